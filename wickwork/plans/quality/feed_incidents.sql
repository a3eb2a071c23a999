WITH judged AS (
    SELECT date_trunc('minute', ingestion_timestamp) AS minute,
           [symbol IS NULL, price IS NULL, volume IS NULL, event_id IS NULL,
            coalesce(price NOT BETWEEN 1 AND 10000, false), coalesce(volume NOT BETWEEN 0 AND 1000000, false),
            symbol IS NOT NULL AND NOT listed] AS broken
    FROM bronze
),
troubled AS (
    SELECT minute, count(*) AS row_count, count_if(list_contains(broken, true)) AS bad_rows,
           minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run
    FROM judged GROUP BY minute HAVING bad_rows >= 3 AND bad_rows * 10 >= row_count
),
reasons AS (
    SELECT run, rule_no, count_if(broken[rule_no]) AS breaks
    FROM (SELECT *, unnest(range(1, 8)) AS rule_no FROM judged JOIN troubled USING (minute))
    GROUP BY run, rule_no
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY breaks DESC, rule_no) = 1
)
SELECT min(minute) AS incident_start, max(minute) + INTERVAL 1 MINUTE AS incident_end,
       sum(row_count)::BIGINT AS row_count, sum(bad_rows)::BIGINT AS bad_rows,
       ['symbol_null', 'price_null', 'volume_null', 'event_id_null', 'price_range', 'volume_range',
        'symbol_unlisted'][rule_no] AS main_reason
FROM troubled JOIN reasons USING (run)
GROUP BY run, rule_no
