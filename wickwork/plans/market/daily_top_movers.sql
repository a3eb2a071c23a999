WITH days AS (
    SELECT trade_date, symbol, sum(volume)::BIGINT AS volume, arg_min(units, place) AS opening,
           arg_max(units, place) - arg_min(units, place) AS change
    FROM clean GROUP BY ALL
),
changes AS (SELECT *, sign(change) * ((20000 * abs(change) + opening) // (2 * opening)) / 100 AS change_pct FROM days),
boards AS (
    SELECT *, 'gainers' AS board, change_pct AS score FROM changes WHERE change_pct > 0
    UNION ALL SELECT *, 'losers', -change_pct FROM changes WHERE change_pct < 0
    UNION ALL SELECT *, 'most_traded', volume FROM changes
)
SELECT trade_date, board,
       (row_number() OVER (PARTITION BY trade_date, board ORDER BY score DESC, symbol))::INTEGER AS place,
       symbol, change_pct, volume
FROM boards QUALIFY place <= 10
