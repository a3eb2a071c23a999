SELECT msg_partition, count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(*) - count(msg_key) AS keyless_count, count(DISTINCT msg_key) AS key_count,
       hex(first(msg_key ORDER BY uses DESC, msg_key)) AS top_key_hex, max(uses) / count(*) AS top_key_share,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM (SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS uses FROM unique_messages)
GROUP BY msg_partition
