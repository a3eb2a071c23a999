"""Consumer group metrics from the commit log: committed offsets, rewinds and lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    unix_millis,
    when,
)

from wickwork.functions.times import HOUR, floor_time
from wickwork.operators.delivery import count_positions
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices, max_of, min_of
from wickwork.operators.quantiles import exact_percentiles
from wickwork.schemas import MESSAGE_POSITION
from wickwork.sources.scratch import materialize


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per group and partition, even after a rewind."""
    latest_offset = max_by("next_offset", "commit_id").alias("committed_offset")
    return commits.groupBy("consumer_group", "msg_partition").agg(latest_offset)


def find_rewinds(commits: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Find commits that move a group's offset backwards in a partition, causing it to reprocess messages."""
    keys = ["consumer_group", "msg_partition"]
    offset = col("next_offset")
    prev_offset = col("previous.next_offset")
    slices = RangeSlices(
        commits.filter(offset.isNotNull()), keys, ["commit_id"], rows_per_slice
    )
    lagged = slices.with_earlier(previous=max_of(struct("commit_id", offset)))
    return lagged.filter(offset < prev_offset).select(
        *keys,
        "commit_id",
        "committed_at",
        prev_offset.alias("from_offset"),
        offset.alias("to_offset"),
        (prev_offset - offset).alias("rewound_offsets"),
    )


def _explode_consumer_groups(df: DataFrame, commits: DataFrame) -> DataFrame:
    groups = commits.agg(collect_set("consumer_group")).scalar()
    return (
        df.withColumn("groups", groups)
        .withColumn("consumer_group", explode("groups"))
        .drop("groups")
    )


def _split_offset_ranges(
    messages: DataFrame,
    positions: DataFrame,
    split_cols: list[str],
    min_cols: list[str],
) -> DataFrame:
    """Split partitions into ranges at all groups' `split_cols` offsets, and join each group's positions to them.

    No range crosses a split point. Its messages are counted once, regardless of the number of groups.
    """
    offsets = positions.select(
        "msg_partition", explode(array(*split_cols)).alias("cut")
    )
    split_points = offsets.groupBy("msg_partition").agg(
        collect_set("cut").alias("cuts")
    )
    bucketed = lookup_join(
        messages, split_points, ["msg_partition"], "left"
    ).withColumn(
        "stretch",
        size(F.filter("cuts", lambda split_point: split_point <= col("msg_offset"))),
    )
    ranges = count_positions(
        bucketed, ["msg_partition", "stretch"], "msg_offset", min_cols
    )
    return _explode_consumer_groups(ranges, positions).join(
        positions, ["consumer_group", "msg_partition"], "left"
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the lag in messages and the number of offsets that expired unread, per group and partition."""
    positions = materialize(committed_offsets(commits), "positions")
    committed_offset = col("committed_offset")
    is_unread = committed_offset.isNull() | (col("min_offset") >= committed_offset)
    return (
        _split_offset_ranges(
            messages, positions, ["committed_offset"], ["msg_timestamp"]
        )
        .groupBy("consumer_group", "msg_partition", committed_offset)
        .agg(
            (F.max("max_offset") + 1).alias("end_offset"),
            F.sum(when(is_unread, col("position_count")).otherwise(0)).alias(
                "lag_messages"
            ),
            F.min(when(is_unread, col("msg_timestamp"))).alias("oldest_unread_at"),
            greatest(F.min("min_offset") - committed_offset, lit(0)).alias(
                "expired_offsets"
            ),
        )
    )


def start_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the start offset per group and partition, with the reason and the skipped and reread message counts.

    A group resumes from its committed offset if that is still in range, and otherwise resets to the earliest offset.
    """
    keys = ["consumer_group", "msg_partition"]
    committed_offset = col("committed")
    positions = commits.groupBy(*keys).agg(
        max_by("next_offset", "commit_id").alias("committed"),
        F.max("next_offset").alias("furthest"),
    )
    ranges = _split_offset_ranges(
        messages,
        materialize(positions, "positions"),
        ["committed", "furthest"],
        ["topic"],
    )

    def count_messages_below(offset_col: str):
        return F.sum(
            when(col("max_offset") < col(offset_col), col("position_count")).otherwise(
                0
            )
        )

    in_range = committed_offset.between(F.min("min_offset"), F.max("max_offset") + 1)
    skipped_count = when(in_range, count_messages_below("committed")).otherwise(0)
    return (
        ranges.groupBy(*keys, committed_offset)
        .agg(
            when(in_range, committed_offset)
            .otherwise(F.min("min_offset"))
            .alias("start_offset"),
            when(in_range, "committed")
            .when(~in_range, "out_of_range")
            .otherwise("no_commit")
            .alias("start_reason"),
            skipped_count.alias("skipped_messages"),
            (count_messages_below("furthest") - skipped_count).alias("reread_messages"),
            F.min("topic").alias("topic"),
        )
        .drop("committed")
    )


def commit_delays(
    commits: DataFrame, messages: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Summarize the delay from each message to the first commit past its offset, per group and hour of record time.

    Messages and commits are scanned together in descending offset order, in range slices. The earliest commit seen
    so far is the one that acknowledged a message, which avoids joining each message to every commit past its offset.
    """
    deduplicated = materialize(
        messages.select(*MESSAGE_POSITION, "msg_timestamp").distinct(), "sent"
    )
    keys = ["consumer_group", "msg_partition"]
    is_commit = col("is_commit")
    message_events = _explode_consumer_groups(deduplicated, commits).select(
        *keys,
        (-col("msg_offset")).alias("depth"),
        lit(False).alias("is_commit"),
        lit(0).cast("long").alias("commit_id"),
        col("msg_timestamp").alias("time"),
    )
    valid_commits = commits.filter(col("next_offset").isNotNull())
    events = message_events.union(
        valid_commits.select(
            *keys, -col("next_offset"), lit(True), "commit_id", "committed_at"
        )
    )
    scanned = RangeSlices(
        events, keys, ["depth", "is_commit", "commit_id"], rows_per_slice
    ).with_earlier(first=min_of(when(is_commit, struct("commit_id", "time"))))
    period = struct(
        "consumer_group", floor_time("time", HOUR).alias("hour_start")
    ).alias("period")
    delay_ms = (unix_millis("first.time") - unix_millis("time")).alias("delay")
    histogram = materialize(
        scanned.filter(~is_commit)
        .groupBy(period, delay_ms)
        .agg(count("*").alias("weight")),
        "delays",
    )

    delay, weight = col("delay"), col("weight")
    acked_count = F.sum(when(delay.isNotNull(), weight).otherwise(0))
    totals = histogram.groupBy("period").agg(
        acked_count.alias("acknowledged"),
        (F.sum(weight) - acked_count).alias("pending"),
        try_divide(F.sum(delay.cast("double") * weight), acked_count).alias("avg_ms"),
        F.max(delay).alias("max_ms"),
    )
    percentiles = exact_percentiles(
        histogram.filter(delay.isNotNull()), "period", "delay", {"p95_ms": 95}
    )
    hourly_stats = totals.join(percentiles, "period", "left")
    return hourly_stats.select(
        "period.*", "acknowledged", "pending", "avg_ms", "p95_ms", "max_ms"
    )
