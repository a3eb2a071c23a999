WITH ends AS (SELECT kafka_partition AS partition_no, max(kafka_offset) AS highest FROM bronze GROUP BY ALL),
positions AS (
    SELECT coalesce(kafka_partition, msg_partition) AS partition_no, coalesce(kafka_offset, msg_offset) AS offset_no,
           count(msg_offset) > 0 AS in_topic, count(kafka_offset) > 0 AS in_bronze,
           bool_and((m.symbol, m.price, m.volume, m.event_id)
                    IS NOT DISTINCT FROM (b.symbol, b.price, b.volume, b.event_id)) AS equal
    FROM parsed m FULL JOIN bronze_ticks b ON kafka_partition = msg_partition AND kafka_offset = msg_offset
    GROUP BY ALL
)
SELECT partition_no AS kafka_partition,
       CASE WHEN NOT in_topic THEN 'expired' WHEN in_bronze THEN if(equal, 'matched', 'differs')
            WHEN offset_no < highest THEN 'lost' ELSE 'pending' END AS status,
       count(*) AS position_count, min(offset_no) AS min_offset, max(offset_no) AS max_offset
FROM positions LEFT JOIN ends USING (partition_no) GROUP BY ALL
