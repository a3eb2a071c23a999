SELECT consumer_group, msg_partition, commit_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
       lag(next_offset) OVER (PARTITION BY consumer_group, msg_partition ORDER BY commit_id) AS from_offset,
       next_offset AS to_offset, from_offset - to_offset AS rewound_offsets
FROM consumer_commits WHERE next_offset IS NOT NULL
QUALIFY rewound_offsets > 0
