SELECT event_id, row_number() OVER copies AS copy_no, kafka_partition, kafka_offset,
       first(kafka_partition) OVER copies AS first_partition, first(kafka_offset) OVER copies AS first_offset,
       CASE WHEN lag(arrival) OVER copies = arrival THEN 'repeated_row'
            WHEN lag(kafka_partition) OVER copies = kafka_partition AND lag(kafka_offset) OVER copies = kafka_offset
                THEN 'replayed'
            ELSE 'resent' END AS cause,
       epoch_us(ingestion_timestamp) - epoch_us(first(ingestion_timestamp) OVER copies) AS delay_us
FROM bronze WHERE event_id IS NOT NULL
WINDOW copies AS (PARTITION BY event_id ORDER BY arrival)
QUALIFY copy_no > 1
