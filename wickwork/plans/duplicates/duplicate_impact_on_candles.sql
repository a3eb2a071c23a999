SELECT symbol, window_start, count(*) AS raw_ticks, sum(volume)::BIGINT AS raw_volume, avg(price) AS raw_avg_price,
       count(*) FILTER (kept) AS kept_ticks, coalesce(sum(volume) FILTER (kept), 0)::BIGINT AS kept_volume,
       avg(price) FILTER (kept) AS kept_avg_price
FROM (SELECT *, event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1 AS kept FROM usable)
GROUP BY ALL HAVING kept_ticks < raw_ticks
