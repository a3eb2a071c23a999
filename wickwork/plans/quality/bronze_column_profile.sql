SELECT * FROM (
    SELECT 'symbol', count(*), count(*) - count(symbol), count(DISTINCT symbol),
           min(length(symbol))::DOUBLE, max(length(symbol))::DOUBLE FROM bronze
    UNION ALL
    SELECT 'price', count(*), count(*) - count(price), count(DISTINCT price),
           min(if(isfinite(price), price, NULL))::DOUBLE, max(if(isfinite(price), price, NULL))::DOUBLE FROM bronze
    UNION ALL
    SELECT 'volume', count(*), count(*) - count(volume), count(DISTINCT volume),
           min(volume)::DOUBLE, max(volume)::DOUBLE FROM bronze
    UNION ALL
    SELECT 'source_timestamp', count(*), count(*) - count(source_timestamp), count(DISTINCT source_timestamp),
           min(length(source_timestamp))::DOUBLE, max(length(source_timestamp))::DOUBLE FROM bronze
    UNION ALL
    SELECT 'event_id', count(*), count(*) - count(event_id), count(DISTINCT event_id),
           min(length(event_id))::DOUBLE, max(length(event_id))::DOUBLE FROM bronze
    UNION ALL
    SELECT 'kafka_partition', count(*), count(*) - count(kafka_partition), count(DISTINCT kafka_partition),
           min(kafka_partition)::DOUBLE, max(kafka_partition)::DOUBLE FROM bronze
    UNION ALL
    SELECT 'kafka_offset', count(*), count(*) - count(kafka_offset), count(DISTINCT kafka_offset),
           min(kafka_offset)::DOUBLE, max(kafka_offset)::DOUBLE FROM bronze
    UNION ALL
    SELECT 'ingestion_timestamp', count(*), count(*) - count(ingestion_timestamp), count(DISTINCT ingestion_timestamp),
           min(floor(epoch(ingestion_timestamp)))::DOUBLE, max(floor(epoch(ingestion_timestamp)))::DOUBLE FROM bronze
) profile(column_name, row_count, null_count, distinct_count, min_value, max_value)
