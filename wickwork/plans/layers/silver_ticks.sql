SELECT event_id, symbol, price, volume, event_time, own_time IS NULL AS time_estimated, trade_date,
       kafka_partition, kafka_offset, ingestion_timestamp
FROM clean
