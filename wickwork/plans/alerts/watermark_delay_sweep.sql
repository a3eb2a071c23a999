SELECT delay_seconds, (SELECT count(*) FROM replayed) AS tick_count, count(symbol) AS late_ticks,
       coalesce(sum(volume), 0)::BIGINT AS late_volume,
       count(DISTINCT (symbol, window_start)) FILTER (symbol IS NOT NULL) AS candles_affected
FROM (SELECT unnest([0, 5, 10, 30, 60, 300, 3600]) AS delay_seconds)
LEFT JOIN replayed ON window_start + to_seconds(60 + delay_seconds) <= latest_seen
GROUP BY delay_seconds
