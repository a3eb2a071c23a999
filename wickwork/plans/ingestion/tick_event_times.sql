SELECT msg_partition, msg_offset, event_time, epoch_ms(date_trunc('millisecond', event_time)) AS event_ms,
       window_start, own_time IS NULL AS from_record
FROM unique_messages
