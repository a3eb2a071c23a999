WITH falls AS (
    SELECT *, max(price) OVER so_far AS peak, units * 1000000000000000000 // max(units) OVER so_far AS share_left,
           min(event_time) OVER (PARTITION BY symbol, price) AS first_at_price
    FROM priced WINDOW so_far AS (PARTITION BY symbol ORDER BY place)
),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY share_left, place) = 1)
SELECT DISTINCT t.symbol, (t.peak - t.price) / t.peak * 100 AS drawdown_pct, t.peak AS peak_price,
       peaks.first_at_price AS peak_time, t.price AS trough_price, t.event_time AS trough_time
FROM troughs t JOIN falls peaks ON peaks.symbol = t.symbol AND peaks.price = t.peak
