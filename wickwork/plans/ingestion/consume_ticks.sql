SELECT msg_partition, msg_offset, event_id, symbol, price, volume
FROM messages WHERE object IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
