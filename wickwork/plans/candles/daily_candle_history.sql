WITH archived AS (
    SELECT symbol, window_start, arg_min(open_price, fragment_id) AS open, max(high_price) AS high,
           min(low_price) AS low, arg_max(close_price, fragment_id) AS close,
           sum(volume) AS volume, sum(tick_count) AS ticks, sum(units) AS units
    FROM fragments WHERE is_usable GROUP BY ALL
),
recent AS (
    SELECT symbol, window_start, arg_min(price, place), max(price), min(price), arg_max(price, place),
           sum(volume), count(*), sum(units)
    FROM usable ANTI JOIN archived USING (symbol, window_start) GROUP BY ALL
),
days AS (
    SELECT symbol, window_start::DATE AS trade_date, arg_min(open, window_start) AS open, max(high) AS high,
           min(low) AS low, arg_max(close, window_start) AS close,
           sum(volume)::BIGINT AS volume, sum(ticks)::BIGINT AS tick_count,
           sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + sum(ticks)) // (2 * sum(ticks))) / 100 AS avg_price
    FROM (FROM archived UNION ALL FROM recent) GROUP BY ALL
)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM days
