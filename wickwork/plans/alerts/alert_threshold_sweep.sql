WITH lengths AS (SELECT unnest([1, 5, 15]) AS window_minutes),
settings AS (SELECT window_minutes, unnest([1, 2, 3, 5, 10]) AS threshold_pct FROM lengths),
windows AS (
    SELECT window_minutes, symbol, time_bucket(to_minutes(window_minutes), event_time) AS bucket,
           if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct
    FROM usable, lengths GROUP BY ALL
)
SELECT window_minutes, threshold_pct, count(symbol) AS candle_count,
       count(*) FILTER (spread_pct > threshold_pct) AS alert_count,
       count(DISTINCT symbol) FILTER (spread_pct > threshold_pct) AS symbols_alerted
FROM settings LEFT JOIN windows USING (window_minutes) GROUP BY ALL
