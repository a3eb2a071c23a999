SELECT symbol, window_start,
       arg_min(price, arrival) FILTER (NOT late) AS open, max(price) FILTER (NOT late) AS high,
       min(price) FILTER (NOT late) AS low, arg_max(price, arrival) FILTER (NOT late) AS close,
       sum(if(late, 0, volume))::BIGINT AS volume, count(*) FILTER (NOT late) AS tick_count,
       count(*) FILTER (late) AS dropped_ticks, sum(if(late, volume, 0))::BIGINT AS dropped_volume
FROM (SELECT *, coalesce(window_start + INTERVAL 70 SECOND <= latest_seen, false) AS late FROM replayed)
GROUP BY ALL
