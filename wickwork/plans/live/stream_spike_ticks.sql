SELECT msg_partition, msg_offset, symbol, window_start, price, avg(price) OVER peers AS window_avg
FROM unique_messages WHERE symbol IS NOT NULL AND price BETWEEN 1 AND 10000
WINDOW peers AS (PARTITION BY symbol, window_start)
QUALIFY 100 * units * count(*) OVER peers > 103 * sum(units) OVER peers
    AND window_start + INTERVAL 1 MINUTE <= max(event_time) OVER () - INTERVAL 10 SECOND
