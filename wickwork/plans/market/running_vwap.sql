SELECT event_id, symbol, event_time, price, (sum(volume) OVER so_far)::BIGINT AS cum_volume,
       sum(price * volume) OVER so_far / nullif(sum(volume) OVER so_far, 0) AS vwap
FROM clean WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY place)
