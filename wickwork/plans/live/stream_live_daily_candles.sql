SELECT symbol, trade_date,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count, max(event_time) AS last_tick_time
FROM usable WHERE price BETWEEN 1 AND 10000 AND usable.volume BETWEEN 0 AND 1000000 GROUP BY ALL
