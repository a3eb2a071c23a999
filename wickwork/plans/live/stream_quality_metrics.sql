SELECT date_trunc('minute', msg_timestamp) AS minute_start, count(*) AS message_count,
       count(*) - count(symbol) AS null_symbol, count(*) - count(price) AS null_price,
       count(*) - count(volume) AS null_volume, count(*) - count(event_id) AS null_event_id,
       count(*) FILTER (price NOT BETWEEN 1 AND 10000) AS bad_price,
       count(*) FILTER (volume NOT BETWEEN 0 AND 1000000) AS bad_volume,
       count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM listed_symbols)) AS unlisted_symbol
FROM messages GROUP BY ALL
