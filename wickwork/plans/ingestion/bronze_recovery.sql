WITH gained AS (
    SELECT if(msg_offset < (SELECT max(kafka_offset) FROM bronze WHERE kafka_partition = msg_partition),
              'refilled', 'resumed') AS origin,
           msg_partition AS kafka_partition, msg_offset AS kafka_offset, event_id
    FROM unique_messages ANTI JOIN bronze ON kafka_partition = msg_partition AND kafka_offset = msg_offset
    UNION ALL SELECT 'stored', kafka_partition, kafka_offset, event_id FROM bronze
)
SELECT origin, kafka_partition, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM (
    FROM gained
    UNION ALL
    SELECT DISTINCT 'backfill', NULL, NULL, event_id FROM drifted_ticks ANTI JOIN gained USING (event_id)
    WHERE symbol IS NOT NULL AND event_id IS NOT NULL AND volume = try_cast(volume AS INTEGER)
      AND regexp_full_match(price, ' *-?[0-9]+(\.[0-9]+)? *')
)
GROUP BY ALL
