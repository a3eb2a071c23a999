SELECT field_name, json_type, count(*) AS message_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       field_name IN ('symbol', 'timestamp', 'event_id') AND json_type = 'string'
           OR field_name IN ('price', 'volume') AND json_type = 'number' AS expected
FROM (
    SELECT msg_timestamp, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM unique_messages, json_each(object) field
    QUALIFY row_number() OVER (PARTITION BY arrival, field.key ORDER BY field.id DESC) = 1
)
GROUP BY field_name, json_type
