WITH merged AS (
    SELECT symbol, window_start, arg_min(open_price, fragment_id) AS open, max(high_price) AS high,
           min(low_price) AS low, arg_max(close_price, fragment_id) AS close,
           sum(volume)::BIGINT AS volume, sum(tick_count)::BIGINT AS ticks,
           sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + sum(tick_count)) // (2 * sum(tick_count))) / 100 AS mean,
           max(high_units) AS top, min(low_units) AS bottom
    FROM fragments WHERE is_usable GROUP BY ALL
)
SELECT symbol, window_start, open, high, low, close, coalesce(volume, 0) AS volume, coalesce(ticks, 0) AS tick_count,
       coalesce(mean, 0) AS avg_price,
       if(bottom > 0, (20000 * (top - bottom) + bottom) // (2 * bottom) / 100, 0) AS spread_pct, spread_pct > 3 AS alert
FROM (SELECT DISTINCT symbol, window_start FROM fragments) LEFT JOIN merged USING (symbol, window_start)
