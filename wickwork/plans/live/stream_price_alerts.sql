SELECT symbol, window_start,
       strftime(window_start, '%H:%M:%S') || '-' || strftime(window_start + INTERVAL 1 MINUTE, '%H:%M:%S')
           AS window_label,
       arg_min(price, arrival) AS open, max(price) AS high, min(price) AS low, arg_max(price, arrival) AS close,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct,
       spread_pct > 3 AS alert
FROM live_ticks
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM live_ticks) - INTERVAL 10 SECOND
GROUP BY symbol, window_start
