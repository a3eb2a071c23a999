WITH traded AS (
    SELECT symbol, window_start, count(*) AS tick_count,
           arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close
    FROM priced GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
    FROM priced GROUP BY symbol, trade_date
)
SELECT symbol, minute AS window_start, if(idle = 0, open, close) AS open, if(idle = 0, high, close) AS high,
       if(idle = 0, low, close) AS low, close, if(idle = 0, tick_count, 0) AS tick_count, idle AS idle_minutes
FROM (
    SELECT traded.*, minute, date_diff('minute', window_start, minute)::INTEGER AS idle
    FROM grid ASOF JOIN traded ON traded.symbol = grid.symbol AND traded.window_start <= grid.minute
)
