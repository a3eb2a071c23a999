WITH judged AS (
    SELECT object IS NOT NULL AS is_object,
           symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND source_timestamp IS NOT NULL
               AND event_id IS NOT NULL AS fields_present,
           if(symbol IS NULL, NULL, coalesce(msg_key = encode(symbol), false)) AS key_matches,
           price BETWEEN 100 AND 500 AS price_range,
           volume BETWEEN 100 AND 10000 AS volume_range,
           if(event_id IS NULL, NULL, count(*) OVER (PARTITION BY event_id) = 1) AS id_unique,
           starts_with(event_id, symbol) AS id_prefix,
           if(symbol IS NULL, NULL, symbol IN (SELECT symbol FROM listed_symbols)) AS symbol_listed
    FROM unique_messages
    -- A row that no rule checks, so that every rule is reported even for an empty topic.
    UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
)
SELECT rule_name, count(kept) AS checked, count(*) FILTER (NOT kept) AS violations
FROM judged UNPIVOT INCLUDE NULLS (kept FOR rule_name IN (
    is_object, fields_present, key_matches, price_range, volume_range, id_unique, id_prefix, symbol_listed
))
GROUP BY ALL
