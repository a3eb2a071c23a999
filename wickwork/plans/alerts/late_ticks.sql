SELECT msg_partition, msg_offset, symbol, event_time, window_start + INTERVAL 1 MINUTE AS window_end,
       latest_seen - INTERVAL 10 SECOND AS watermark_time, epoch_us(watermark_time) - epoch_us(window_end) AS late_by_us
FROM replayed WHERE window_end <= watermark_time
