SELECT symbol, trade_date, count(*) AS tick_count, count(*) FILTER (move > 0) AS up_ticks,
       count(*) FILTER (move < 0) AS down_ticks, coalesce(sqrt(sum(move * move)), 0) AS volatility,
       coalesce(max(abs(move)), 0) AS max_abs_return
FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY place)) AS move FROM priced)
GROUP BY ALL
