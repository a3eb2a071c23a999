SELECT symbol, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price,
       if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct,
       spread_pct > 3 AS alert
FROM usable GROUP BY symbol, window_start
