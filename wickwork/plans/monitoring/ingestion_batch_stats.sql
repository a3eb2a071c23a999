SELECT ingestion_timestamp, count(*) AS row_count, count(DISTINCT kafka_partition) AS partition_count,
       count(DISTINCT (kafka_partition, kafka_offset)) AS position_count,
       count(DISTINCT (kafka_partition, kafka_offset)) FILTER (first_batch < ingestion_timestamp) AS replayed_positions,
       epoch_us(ingestion_timestamp) - lag(epoch_us(ingestion_timestamp)) OVER (ORDER BY ingestion_timestamp) AS gap_us
FROM (SELECT *, min(ingestion_timestamp) OVER (PARTITION BY kafka_partition, kafka_offset) AS first_batch FROM bronze)
GROUP BY ingestion_timestamp
