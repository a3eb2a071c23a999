SELECT symbol, try_cast(price AS DOUBLE) AS price, try_cast(volume AS INTEGER) AS volume, source_timestamp, event_id,
       NULL::INTEGER AS kafka_partition, NULL::BIGINT AS kafka_offset,
       make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp
FROM drifted_ticks d ANTI JOIN bronze_ticks USING (event_id)
WHERE symbol IS NOT NULL AND event_id IS NOT NULL AND regexp_full_match(d.price, ' *-?[0-9]+(\.[0-9]+)? *')
  AND d.volume = floor(d.volume) AND d.volume BETWEEN -2147483648 AND 2147483647
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY d.ingestion_timestamp, try_cast(d.price AS DOUBLE), d.volume, symbol, source_timestamp NULLS LAST
) = 1
