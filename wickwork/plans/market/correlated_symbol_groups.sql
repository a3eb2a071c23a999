WITH RECURSIVE strong AS (SELECT symbol_a, symbol_b FROM pairs WHERE overlap >= 20 AND correlation >= 0.6),
links AS (SELECT symbol_a, symbol_b FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reachable(symbol, other) AS (
    SELECT symbol, symbol FROM listed_symbols
    UNION
    SELECT symbol, symbol_b FROM reachable JOIN links ON symbol_a = other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol
