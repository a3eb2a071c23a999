WITH positions AS (
    SELECT consumer_group, msg_partition, arg_max_null(next_offset, commit_id) AS committed_offset
    FROM consumer_commits GROUP BY ALL
)
SELECT consumer_group, msg_partition, committed_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= committed_offset, true)) AS lag_messages,
       min(msg_timestamp) FILTER (coalesce(msg_offset >= committed_offset, true)) AS oldest_unread_at,
       greatest(min(msg_offset) - committed_offset, 0) AS expired_offsets
FROM (SELECT * FROM parsed, (SELECT DISTINCT consumer_group FROM consumer_commits))
LEFT JOIN positions USING (consumer_group, msg_partition)
GROUP BY consumer_group, msg_partition, committed_offset
