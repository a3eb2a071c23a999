SELECT event_id, symbol, price, volume, event_time, kafka_partition, kafka_offset, 'bronze' AS origin FROM clean
UNION ALL
SELECT event_id, symbol, price, volume, event_time, msg_partition, msg_offset, 'topic'
FROM valid_messages ANTI JOIN clean USING (event_id)
