SELECT event_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       min(price) FILTER (isfinite(price)) AS min_price, max(price) FILTER (isfinite(price)) AS max_price,
       coalesce(sum(volume) FILTER (version_no > 1), 0)::BIGINT AS lost_volume
FROM (
    SELECT event_id, price, volume, count(*) AS copies,
           row_number() OVER (PARTITION BY event_id ORDER BY min(arrival)) AS version_no
    FROM bronze WHERE event_id IS NOT NULL GROUP BY event_id, symbol, price, volume, source_timestamp
)
GROUP BY event_id HAVING count(*) > 1
