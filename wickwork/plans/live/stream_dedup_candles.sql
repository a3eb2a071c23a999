SELECT symbol, window_start,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price
FROM (
    SELECT * FROM replayed
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY symbol, window_start, event_id ORDER BY arrival) = 1
)
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM live_ticks) - INTERVAL 10 SECOND
GROUP BY ALL
