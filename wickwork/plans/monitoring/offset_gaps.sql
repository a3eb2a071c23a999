SELECT kafka_partition, lag(kafka_offset) OVER log + 1 AS gap_start, kafka_offset - 1 AS gap_end,
       kafka_offset - lag(kafka_offset) OVER log - 1 AS missing_count,
       lag(ingested_at) OVER log AS before_ingested_at, ingested_at AS after_ingested_at
FROM (SELECT kafka_partition, kafka_offset, min(ingestion_timestamp) AS ingested_at FROM bronze GROUP BY ALL)
WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
