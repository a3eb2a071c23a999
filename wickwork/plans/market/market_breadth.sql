WITH minutes AS (
    SELECT symbol, trade_date, window_start AS traded, arg_min(price, place) AS open, arg_max(price, place) AS close
    FROM priced GROUP BY ALL
), members AS (
    SELECT window_start, symbol, arg_min(open, traded) AS opening, arg_max(close, traded) AS price
    FROM (SELECT DISTINCT trade_date, window_start FROM priced) JOIN minutes USING (trade_date)
    WHERE traded <= window_start GROUP BY ALL
)
SELECT window_start, count(*) AS symbol_count, count(*) FILTER (price > opening) AS advancing,
       count(*) FILTER (price < opening) AS declining, count(*) FILTER (price = opening) AS unchanged,
       100 * median(price / opening) AS index_level
FROM members GROUP BY ALL
