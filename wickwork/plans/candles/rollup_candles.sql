SELECT interval_minutes, symbol, time_bucket(to_minutes(interval_minutes), window_start) AS bucket_start,
       arg_min(open_price, (window_start, fragment_id)) AS open, max(high_price) AS high, min(low_price) AS low,
       arg_max(close_price, (window_start, fragment_id)) AS close,
       sum(volume)::BIGINT AS volume, sum(tick_count)::BIGINT AS tick_count,
       sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + sum(tick_count)) // (2 * sum(tick_count))) / 100
           AS avg_price
FROM (SELECT *, unnest([5, 60, 1440]) AS interval_minutes FROM fragments WHERE is_usable)
GROUP BY ALL
