SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'not_object'
            WHEN symbol IS NULL OR (object ->> '$.price') IS NULL OR (object ->> '$.volume') IS NULL
                 OR source_timestamp IS NULL OR event_id IS NULL THEN 'missing_field'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume'
            WHEN own_time IS NULL THEN 'bad_timestamp'
       END AS reason,
       coalesce(octet_length(msg_value), 0) AS payload_bytes
FROM unique_messages WHERE reason IS NOT NULL
