SELECT spellings.symbol, known.symbol AS listed_symbol, row_count, first_seen, last_seen
FROM (
    SELECT symbol, count(*) AS row_count, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
           [if(unicode(letter) BETWEEN 65281 AND 65374, chr(unicode(letter) - 65248), letter)
            FOR letter IN string_split(symbol, '')] AS letters
    FROM bronze WHERE symbol IS NOT NULL AND NOT listed GROUP BY symbol
) spellings
LEFT JOIN listed_symbols known ON known.symbol = upper(trim(array_to_string(letters, ''), ' '))
