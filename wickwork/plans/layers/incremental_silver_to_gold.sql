WITH silver AS (
    SELECT symbol, trade_date, price, volume, false AS merged,
           (event_time, kafka_partition, kafka_offset, false, ingestion_timestamp) AS place
    FROM clean
    UNION ALL
    SELECT symbol, event_time::DATE, price, volume, true, (event_time, msg_partition, msg_offset, true, event_time)
    FROM valid_messages ANTI JOIN clean USING (event_id)
), gold AS (
    SELECT symbol, trade_date,
           arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS tick_count, sum(price * volume) / nullif(sum(volume), 0) AS vwap,
           arg_max(price, place) FILTER (NOT merged) AS initial_close, bool_or(merged) AS has_new_ticks
    FROM silver GROUP BY ALL
)
SELECT * EXCLUDE (initial_close, has_new_ticks), lag(close) OVER days AS prev_close,
       CASE WHEN initial_close IS NULL THEN 'inserted'
            WHEN has_new_ticks OR lag(close) OVER days IS DISTINCT FROM lag(initial_close IGNORE NULLS) OVER days
            THEN 'updated' ELSE 'unchanged' END AS status
FROM gold WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
