SELECT symbol, event_time::DATE AS trade_date,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price
FROM valid_messages GROUP BY ALL
