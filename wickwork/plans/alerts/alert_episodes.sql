SELECT symbol, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 MINUTE AS episode_end,
       count(*)::INTEGER AS minute_count, sum(tick_count)::BIGINT AS tick_count, max(high) AS high, min(low) AS low,
       max(spread_pct) AS peak_spread_pct
FROM (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY window_start)) AS run
    FROM priced_minutes WHERE spread_pct > 3
)
GROUP BY symbol, run
