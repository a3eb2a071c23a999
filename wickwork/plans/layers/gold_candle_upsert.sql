SELECT symbol, window_start,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       count(DISTINCT ingestion_timestamp::DATE)::INTEGER AS load_count,
       max(ingestion_timestamp::DATE) AS last_load_date
FROM usable GROUP BY ALL
