SELECT *, failed_checks = '' AS promoted
FROM (
    SELECT ingestion_timestamp, count(*) AS row_count, concat_ws(',',
        if(bool_or(symbol IS NULL), 'symbol_null', NULL),
        if(bool_or(price IS NULL), 'price_null', NULL),
        if(bool_or(volume IS NULL), 'volume_null', NULL),
        if(bool_or(event_id IS NULL), 'event_id_null', NULL),
        if(bool_or(price NOT BETWEEN 1 AND 10000), 'price_range', NULL),
        if(bool_or(volume NOT BETWEEN 0 AND 1000000), 'volume_range', NULL),
        if(bool_or(symbol IS NOT NULL AND NOT listed), 'symbol_unlisted', NULL),
        if(count(event_id) > count(DISTINCT event_id), 'event_id_repeated', NULL)
    ) AS failed_checks
    FROM bronze GROUP BY ALL
)
