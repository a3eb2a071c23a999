SELECT symbol, price, volume, source_timestamp, event_id, kafka_partition, kafka_offset, ingestion_timestamp,
       concat_ws(',',
           if(symbol IS NULL, 'symbol_null', NULL),
           if(price IS NULL, 'price_null', NULL),
           if(volume IS NULL, 'volume_null', NULL),
           if(event_id IS NULL, 'event_id_null', NULL),
           if(price NOT BETWEEN 1 AND 10000, 'price_range', NULL),
           if(volume NOT BETWEEN 0 AND 1000000, 'volume_range', NULL),
           if(symbol IS NOT NULL AND NOT listed, 'symbol_unlisted', NULL)
       ) AS reasons
FROM bronze WHERE reasons <> ''
