SELECT symbol, count(*) AS observations, regr_slope(own, market) AS beta, regr_intercept(own, market) AS alpha,
       regr_r2(own, market) AS r_squared
FROM (
    SELECT a.symbol, a.period, a.log_return AS own, avg(b.log_return) AS market
    FROM returns a JOIN returns b ON a.period = b.period AND a.symbol <> b.symbol GROUP BY ALL
)
GROUP BY symbol HAVING count(*) >= 5 AND min(own) < max(own) AND min(market) < max(market)
