SELECT symbol, start AS window_start, max(price) AS high, min(price) AS low, count(*) AS tick_count,
       if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 60, 10))) AS start FROM live_ticks)
WHERE start + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM live_ticks) - INTERVAL 10 SECOND
GROUP BY symbol, start HAVING spread_pct > 3
