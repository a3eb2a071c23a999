WITH hours AS (
    SELECT kafka_partition, date_trunc('hour', ingestion_timestamp) AS hour_start, count(*) AS row_count,
           count(*) - count(event_id) FILTER (listed AND price BETWEEN 1 AND 10000 AND volume BETWEEN 0 AND 1000000)
               AS bad_rows
    FROM bronze GROUP BY ALL
)
SELECT *, bad_rows / row_count AS bad_share, (
    SELECT sum(bad_rows) / sum(row_count) FROM hours past
    WHERE past.kafka_partition = hours.kafka_partition
      AND past.hour_start < hours.hour_start AND past.hour_start >= hours.hour_start - INTERVAL 24 HOUR
) AS baseline_share
FROM hours
