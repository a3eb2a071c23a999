SELECT symbol, trade_date, min(event_time) AS first_time, max(event_time) AS last_time,
       sum(price * held) / nullif(sum(held), 0) AS twap
FROM (
    SELECT *, epoch_us(lead(event_time) OVER (PARTITION BY symbol, trade_date ORDER BY place) - event_time) AS held
    FROM priced
)
GROUP BY ALL
