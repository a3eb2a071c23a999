WITH punctual AS (
    SELECT *, date_trunc('hour', msg_timestamp) AS batch FROM live_ticks
    WHERE event_time <= msg_timestamp + INTERVAL 10 SECOND
), batches AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM punctual GROUP BY batch
)
SELECT symbol, window_start,
       arg_min(price, arrival) AS open, max(price) AS high, min(price) AS low, arg_max(price, arrival) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct,
       spread_pct > 3 AS alert
FROM punctual JOIN batches USING (batch)
WHERE coalesce(window_start + INTERVAL 70 SECOND > seen, true)
  AND window_start + INTERVAL 70 SECOND <= (SELECT max(event_time) FROM punctual)
GROUP BY symbol, window_start
