SELECT symbol, window_start,
       json_object('symbol', symbol, 'window', label, 'open', open, 'high', high, 'low', low, 'close', close,
                   'avg_price', avg_price, 'volume', volume, 'tick_count', tick_count, 'spread_pct', spread_pct,
                   'alert', spread_pct > 3)::VARCHAR AS record_json,
       concat(if(spread_pct > 3, '🚨 ALERT', '📊 CANDLE'), ' | ', symbol, ' | Window: ', label, ' | O:', open, ' H:', high,
              ' L:', low, ' C:', close, ' | Avg:', avg_price, ' | Vol:', volume, ' | Spread:', spread_pct, '%') AS log_line
FROM (
    SELECT symbol, window_start,
           strftime(window_start, '%H:%M:%S') || '-' || strftime(window_start + INTERVAL 1 MINUTE, '%H:%M:%S') AS label,
           arg_min(price, arrival) AS open, max(price) AS high, min(price) AS low, arg_max(price, arrival) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS tick_count,
           sign(sum(units)) * ((abs(sum(units)) // 50000000000000 + count(*)) // (2 * count(*))) / 100 AS avg_price,
           if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct
    FROM usable WHERE price BETWEEN 1 AND 10000 GROUP BY symbol, window_start
)
