SELECT symbol, price, volume, source_timestamp, event_id, kafka_partition, kafka_offset, ingestion_timestamp
FROM bronze QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
