SELECT symbol, price, event_time, msg_partition, msg_offset
FROM messages WHERE symbol IS NOT NULL AND price BETWEEN 1 AND 10000
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY place DESC) = 1
