WITH measured AS (
    SELECT symbol, 'volume' AS measure, ingestion_timestamp::DATE AS day, volume::BIGINT AS amount
    FROM bronze WHERE listed AND volume BETWEEN 0 AND 1000000
    UNION ALL
    SELECT symbol, 'latency_ms', ingestion_timestamp::DATE, date_diff('millisecond', own_time, ingestion_timestamp)
    FROM bronze WHERE listed AND own_time IS NOT NULL
), days AS (
    SELECT symbol, measure, day AS ingestion_date, count(*) AS value_count,
           lag(day) OVER series AS baseline_date, lag(count(*)) OVER series AS baseline_count
    FROM measured GROUP BY symbol, measure, day WINDOW series AS (PARTITION BY symbol, measure ORDER BY day)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS distance
FROM (
    SELECT days.*, sum((day = ingestion_date)::INT) OVER up_to / value_count
                   - sum((day = baseline_date)::INT) OVER up_to / baseline_count AS gap
    FROM days JOIN measured USING (symbol, measure) WHERE day IN (ingestion_date, baseline_date)
    WINDOW up_to AS (PARTITION BY symbol, measure, ingestion_date ORDER BY amount)
)
GROUP BY ALL
