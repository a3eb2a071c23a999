WITH named AS (
    SELECT msg_partition, msg_offset,
           NOT list_has_all(json_keys(object), ['symbol', 'price', 'volume', 'timestamp', 'event_id']) AS renamed,
           object -> if(json_exists(object, '$.symbol'), '$.symbol', '$.Symbol') AS given_symbol,
           object -> if(json_exists(object, '$.price'), '$.price', '$.Price') AS given_price,
           object -> if(json_exists(object, '$.volume'), '$.volume', '$.Volume') AS given_volume,
           object -> if(json_exists(object, '$.timestamp'), '$.timestamp', '$.Timestamp') AS given_time,
           object -> if(json_exists(object, '$.event_id'), '$.event_id', '$.Event_id') AS given_id
    FROM unique_messages WHERE object IS NOT NULL
), typed AS (
    SELECT *, given_symbol ->> '$' AS symbol, given_id ->> '$' AS event_id, given_time ->> '$' AS written,
           if(regexp_full_match(given_price ->> '$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
              try_cast(given_price ->> '$' AS DOUBLE), NULL) AS price,
           if(regexp_full_match(given_volume ->> '$', '-?(0|[1-9]\d*)'),
              try_cast(given_volume ->> '$' AS INTEGER), NULL) AS volume,
           if(regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'),
              make_timestamp(epoch_us(try_cast(
                  written || if(regexp_matches(written, '.{19}[Z+-]'), '', 'Z') AS TIMESTAMPTZ
              ))), NULL) AS own_time,
           CASE WHEN json_type(given_time) IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(try_cast(written AS UINTEGER)::BIGINT * 1000000)
                WHEN regexp_full_match(written, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_strptime(written, '%d/%m/%Y %H:%M:%S')
                ELSE own_time END AS event_time
    FROM named
)
SELECT msg_partition, msg_offset, symbol, price, volume, event_id, event_time,
       concat_ws(',', if(renamed, 'names', NULL), if(json_type(given_price) = 'VARCHAR', 'price', NULL),
                 if(json_type(given_volume) = 'VARCHAR', 'volume', NULL), if(own_time IS NULL, 'timestamp', NULL)) AS repairs
FROM typed
WHERE symbol IS NOT NULL AND event_id IS NOT NULL AND isfinite(price) AND volume IS NOT NULL
  AND event_time IS NOT NULL AND repairs <> ''
