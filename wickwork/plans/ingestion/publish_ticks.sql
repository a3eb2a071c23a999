SELECT quote_id, symbol AS msg_key,
       json_object('symbol', symbol, 'price', price, 'volume', volume, 'timestamp', tick_timestamp,
                   'event_id', event_id)::VARCHAR AS msg_value,
       price, volume, tick_timestamp, event_id
FROM (
    SELECT quote_id, symbol, volume, round(try_cast(price::VARCHAR AS DECIMAL(30, 16)), 2)::DOUBLE AS price,
           replace(strftime(make_timestamp(epoch_us(quoted_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
               AS tick_timestamp,
           symbol || '-' || epoch_us(quoted_at) AS event_id
    FROM feed_quotes
    WHERE symbol IS NOT NULL AND volume IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(feed_quotes.price)
)
