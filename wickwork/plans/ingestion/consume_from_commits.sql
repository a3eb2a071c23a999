WITH positions AS (
    SELECT msg_partition, arg_max_null(next_offset, commit_id) AS committed
    FROM consumer_commits WHERE consumer_group = 'analytics' GROUP BY ALL
)
SELECT msg_partition, min(msg_offset) FILTER (unread) AS first_offset, count(*) FILTER (unread) AS messages_read,
       count(*) FILTER (unread AND coalesce(octet_length(msg_value), 0) = 0) AS empty_messages,
       coalesce(max(msg_offset) FILTER (unread) + 1, max(committed)) AS next_offset
FROM (
    SELECT *, coalesce(msg_offset >= committed, true) AS unread
    FROM unique_messages LEFT JOIN positions USING (msg_partition)
)
GROUP BY ALL
