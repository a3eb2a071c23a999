SELECT symbol, window_start, high, low, spread_pct,
       top.arrival.partition AS high_partition, top.arrival."offset" AS high_offset,
       bottom.arrival.partition AS low_partition, bottom.arrival."offset" AS low_offset,
       if(bottom < top, 'up', 'down') AS direction
FROM (
    SELECT symbol, window_start, max(price) AS high, min(price) AS low,
           if(min(units) > 0, (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100, 0) AS spread_pct,
           first(place ORDER BY price DESC, place) AS top, first(place ORDER BY price, place) AS bottom
    FROM usable GROUP BY ALL
)
WHERE spread_pct > 3
