SELECT symbol, date_trunc('hour', event_time) AS hour_start,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count, count(DISTINCT window_start)::INTEGER AS minute_count,
       (count(DISTINCT window_start) FILTER (bottom > 0 AND 100000 * (top - bottom) >= 3005 * bottom))::INTEGER
           AS alert_minutes
FROM (
    SELECT *, max(units) OVER peers AS top, min(units) OVER peers AS bottom
    FROM live_ticks WINDOW peers AS (PARTITION BY symbol, window_start)
)
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM live_ticks) - INTERVAL 10 SECOND
GROUP BY ALL
