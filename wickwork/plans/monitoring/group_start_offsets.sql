WITH positions AS (
    SELECT consumer_group, msg_partition, arg_max_null(next_offset, commit_id) AS committed, max(next_offset) AS furthest
    FROM consumer_commits GROUP BY ALL
), starts AS (
    SELECT *, CASE WHEN committed IS NULL THEN 'no_commit'
                   WHEN committed BETWEEN lowest AND highest + 1 THEN 'committed' ELSE 'out_of_range' END AS start_reason,
           if(start_reason = 'committed', committed, lowest) AS start_offset
    FROM (
        SELECT msg_partition, min(msg_offset) AS lowest, max(msg_offset) AS highest,
               unnest((SELECT list(DISTINCT consumer_group) FROM positions)) AS consumer_group
        FROM tick_messages GROUP BY msg_partition
    ) LEFT JOIN positions USING (consumer_group, msg_partition)
)
SELECT consumer_group, msg_partition, start_offset, start_reason,
       count(DISTINCT msg_offset) FILTER (msg_offset < start_offset) AS skipped_messages,
       count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset AND msg_offset < furthest) AS reread_messages
FROM starts JOIN tick_messages USING (msg_partition) GROUP BY ALL
