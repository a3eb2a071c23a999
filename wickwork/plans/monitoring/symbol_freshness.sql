WITH dates AS (SELECT ingestion_timestamp::DATE AS ingestion_date, max(ingestion_timestamp) AS latest FROM bronze GROUP BY 1)
SELECT grid.symbol, ingestion_date, count(*) FILTER (ingestion_timestamp::DATE = ingestion_date) AS row_count,
       max(ingestion_timestamp) AS last_ingested_at,
       (epoch_us(latest) - epoch_us(max(ingestion_timestamp))) // 1000000 AS stale_seconds
FROM (SELECT * FROM listed_symbols, dates) grid
LEFT JOIN bronze ON bronze.symbol = grid.symbol AND ingestion_timestamp <= latest
GROUP BY grid.symbol, ingestion_date, latest
