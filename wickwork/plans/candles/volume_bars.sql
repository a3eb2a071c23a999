SELECT symbol, bar_no, min(event_time) AS first_time, max(event_time) AS last_time,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM (SELECT *, ((sum(volume) OVER (PARTITION BY symbol ORDER BY place) - volume) // 50000)::BIGINT AS bar_no FROM clean)
GROUP BY ALL
