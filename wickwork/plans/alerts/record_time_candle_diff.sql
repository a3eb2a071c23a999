WITH by_event AS (
    SELECT symbol, window_start, count(*) AS ticks, sum(volume)::BIGINT AS volume, max(price) AS high, min(price) AS low
    FROM live_ticks GROUP BY 1, 2
),
by_record AS (
    SELECT symbol, date_trunc('minute', msg_timestamp) AS window_start,
           count(*) AS ticks, sum(volume)::BIGINT AS volume, max(price) AS high, min(price) AS low
    FROM live_ticks GROUP BY 1, 2
)
SELECT symbol, window_start,
       coalesce(e.ticks, 0) AS event_ticks, coalesce(e.volume, 0) AS event_volume,
       e.high AS event_high, e.low AS event_low,
       coalesce(r.ticks, 0) AS record_ticks, coalesce(r.volume, 0) AS record_volume,
       r.high AS record_high, r.low AS record_low
FROM by_event e FULL JOIN by_record r USING (symbol, window_start)
WHERE (e.ticks, e.volume, e.high, e.low) IS DISTINCT FROM (r.ticks, r.volume, r.high, r.low)
