WITH delays AS (
    SELECT sent.consumer_group, date_trunc('hour', msg_timestamp) AS hour_start, arrival,
           epoch_ms(arg_min(committed_at, commit_id)) - epoch_ms(min(msg_timestamp)) AS ms
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits)) AS consumer_group
        FROM unique_messages
    ) sent
    LEFT JOIN consumer_commits made
        ON made.consumer_group = sent.consumer_group AND made.msg_partition = sent.msg_partition AND next_offset > msg_offset
    GROUP BY 1, 2, 3
)
SELECT consumer_group, hour_start, count(ms) AS acknowledged, count(*) - count(ms) AS pending, avg(ms) AS avg_ms,
       min(ms) FILTER (100 * covered >= 95 * n) AS p95_ms, max(ms) AS max_ms
FROM (
    SELECT *, count(ms) OVER (PARTITION BY consumer_group, hour_start ORDER BY ms) AS covered,
           count(ms) OVER (PARTITION BY consumer_group, hour_start) AS n
    FROM delays
)
GROUP BY ALL
