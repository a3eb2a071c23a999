SELECT (row_number() OVER (ORDER BY arrival))::INTEGER AS row_no,
       symbol, price, volume, source_timestamp, event_id, kafka_partition, kafka_offset, ingestion_timestamp,
       count(*) OVER () AS total_rows
FROM bronze QUALIFY row_no <= 10
