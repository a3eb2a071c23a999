-- The selections of ticks that the statements share. Times are UTC without a zone, and `units` is a
-- price's exact decimal value as a whole number of 1e-16ths.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM (SELECT *, try(decode(msg_value)) AS text FROM tick_messages)
),
parsed AS (
    SELECT msg_key, msg_value, msg_partition, msg_offset, object,
           make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
           object ->> '$.symbol' AS symbol,
           CASE WHEN json_type(object, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.price' AS DOUBLE) END AS price,
           CASE WHEN json_type(object, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.volume' AS INTEGER) END AS volume,
           object ->> '$.timestamp' AS source_timestamp,
           object ->> '$.event_id' AS event_id
    FROM payloads
),
messages AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               source_timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
           ) THEN make_timestamp(epoch_us(try_cast(
               source_timestamp || if(regexp_matches(source_timestamp, '.{19}[Z+-]'), '', 'Z') AS TIMESTAMPTZ
           ))) END AS own_time,
           coalesce(own_time, msg_timestamp) AS event_time,
           date_trunc('minute', event_time) AS window_start,
           {'partition': msg_partition, 'offset': msg_offset} AS arrival,
           {'time': event_time, 'arrival': arrival} AS place,
           replace(try_cast(price::VARCHAR AS DECIMAL(30, 16))::VARCHAR, '.', '')::HUGEINT AS units
    FROM parsed
),
bronze AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               source_timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
           ) THEN make_timestamp(epoch_us(try_cast(
               source_timestamp || if(regexp_matches(source_timestamp, '.{19}[Z+-]'), '', 'Z') AS TIMESTAMPTZ
           ))) END AS own_time,
           coalesce(own_time, ingestion_timestamp) AS event_time,
           date_trunc('minute', event_time) AS window_start,
           event_time::DATE AS trade_date,
           {'partition': kafka_partition, 'offset': kafka_offset, 'batch': ingestion_timestamp} AS arrival,
           {'time': event_time, 'arrival': arrival} AS place,
           replace(try_cast(price::VARCHAR AS DECIMAL(30, 16))::VARCHAR, '.', '')::HUGEINT AS units,
           symbol IN (SELECT symbol FROM listed_symbols) AS listed
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp) FROM bronze_ticks)
),
unique_messages AS (SELECT DISTINCT ON (arrival) * FROM messages),
live_ticks AS (SELECT * FROM messages WHERE symbol IS NOT NULL AND isfinite(price) AND volume IS NOT NULL),
valid_messages AS (
    SELECT * FROM messages
    WHERE symbol IN (SELECT symbol FROM listed_symbols) AND price BETWEEN 1 AND 10000
      AND volume BETWEEN 0 AND 1000000 AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
),
replayed AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_seen
    FROM (SELECT DISTINCT ON (arrival) * FROM live_ticks)
),
usable AS (SELECT * FROM bronze WHERE symbol IS NOT NULL AND isfinite(price) AND volume IS NOT NULL),
priced AS (SELECT * FROM bronze WHERE listed AND price BETWEEN 1 AND 10000),
clean AS (
    SELECT * FROM priced WHERE volume BETWEEN 0 AND 1000000 AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
),
priced_minutes AS (
    SELECT symbol, window_start, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
           max(event_time) AS last_time, count(*) AS tick_count,
           (20000 * (max(units) - min(units)) + min(units)) // (2 * min(units)) / 100 AS spread_pct
    FROM priced GROUP BY ALL
),
half_hours AS (
    SELECT symbol, time_bucket(INTERVAL 30 MINUTE, event_time) AS period, arg_max(price, place) AS close
    FROM priced GROUP BY ALL
),
returns AS (
    SELECT now.symbol, now.period, ln(now.close / before.close) AS log_return
    FROM half_hours now
    JOIN half_hours before ON before.symbol = now.symbol AND before.period = now.period - INTERVAL 30 MINUTE
),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS overlap,
           corr(a.log_return, b.log_return) AS correlation
    FROM returns a JOIN returns b ON a.period = b.period AND a.symbol < b.symbol
    GROUP BY ALL
    HAVING min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
),
fragments AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(window_start)) AS window_start),
           coalesce(tick_count > 0 AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
                    AND isfinite(close_price) AND isfinite(sum_price), false) AS is_usable,
           replace(try_cast(high_price::VARCHAR AS DECIMAL(30, 16))::VARCHAR, '.', '')::HUGEINT AS high_units,
           replace(try_cast(low_price::VARCHAR AS DECIMAL(30, 16))::VARCHAR, '.', '')::HUGEINT AS low_units,
           replace(try_cast(sum_price::VARCHAR AS DECIMAL(30, 16))::VARCHAR, '.', '')::HUGEINT AS units
    FROM candle_fragments
)
