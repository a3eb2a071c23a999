WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY place) > INTERVAL 30 SECOND AS starts
    FROM usable
)
SELECT symbol, min(event_time) AS session_start, max(event_time) + INTERVAL 30 SECOND AS session_end,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY place) AS session_no FROM paused)
GROUP BY symbol, session_no
