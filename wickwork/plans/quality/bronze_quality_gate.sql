WITH declared AS (SELECT column_name, column_type FROM (DESCRIBE bronze_ticks)),
counted(check_no, kind, column_name, unexpected_count) AS (
    SELECT 9, 'not_null', 'symbol', count(*) - count(symbol) FROM bronze_ticks
    UNION ALL SELECT 10, 'not_null', 'price', count(*) - count(price) FROM bronze_ticks
    UNION ALL SELECT 11, 'not_null', 'volume', count(*) - count(volume) FROM bronze_ticks
    UNION ALL SELECT 12, 'not_null', 'event_id', count(*) - count(event_id) FROM bronze_ticks
    UNION ALL SELECT 16, 'between', 'price', count(*) FILTER (price NOT BETWEEN 1 AND 10000) FROM bronze_ticks
    UNION ALL SELECT 17, 'between', 'volume', count(*) FILTER (volume NOT BETWEEN 0 AND 1000000) FROM bronze_ticks
    UNION ALL SELECT 18, 'in_set', 'symbol', count(symbol) FROM bronze_ticks ANTI JOIN listed_symbols USING (symbol)
    UNION ALL SELECT 19, 'unique', 'event_id', count(event_id)
    FROM (SELECT event_id FROM bronze_ticks QUALIFY count(*) OVER (PARTITION BY event_id) > 1)
),
checks AS (
    SELECT check_no, kind, column_name, coalesce(unexpected_count = 0, false) AS success, unexpected_count
    FROM counted
    UNION ALL
    SELECT check_no, 'exists', column_name, column_type IS NOT NULL, NULL
    FROM (VALUES (1, 'symbol'), (2, 'price'), (3, 'volume'), (4, 'event_id'), (5, 'source_timestamp'),
                 (6, 'ingestion_timestamp'), (7, 'kafka_partition'), (8, 'kafka_offset')) wanted(check_no, column_name)
    LEFT JOIN declared USING (column_name)
    UNION ALL
    SELECT check_no, 'type', column_name, coalesce(regexp_full_match(column_type, types), false), NULL
    FROM (VALUES (13, 'symbol', 'VARCHAR'), (14, 'price', 'FLOAT|DOUBLE'),
                 (15, 'volume', 'INTEGER|.*INT')) wanted(check_no, column_name, types)
    LEFT JOIN declared USING (column_name)
    UNION ALL
    SELECT 20, 'row_count', NULL, count(*) BETWEEN 1 AND 10000000, NULL FROM bronze_ticks
)
SELECT count(*)::INTEGER AS total_checks, count_if(success)::INTEGER AS passed,
       count_if(NOT success)::INTEGER AS failed, round(100 * count_if(success) / count(*), 1) AS success_rate,
       bool_and(success) AS overall_pass,
       coalesce(string_agg(kind, ',' ORDER BY check_no) FILTER (NOT success), '') AS failed_checks
FROM checks
