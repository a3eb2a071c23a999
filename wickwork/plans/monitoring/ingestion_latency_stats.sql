WITH latencies AS (
    SELECT symbol, date_diff('millisecond', own_time, ingestion_timestamp) AS ms,
           100 * count(*) OVER (PARTITION BY symbol ORDER BY ms) AS covered, count(*) OVER (PARTITION BY symbol) AS n
    FROM bronze WHERE own_time IS NOT NULL
)
SELECT symbol, count(*) AS tick_count, min(ms) AS min_ms, avg(ms) AS avg_ms,
       min(ms) FILTER (covered >= 50 * n) AS p50_ms, min(ms) FILTER (covered >= 95 * n) AS p95_ms,
       min(ms) FILTER (covered >= 99 * n) AS p99_ms, max(ms) AS max_ms, count(*) FILTER (ms < 0) AS negative_count
FROM latencies GROUP BY ALL
