"""Persisted consumer group start offsets, so that a restarted stream doesn't reread the whole topic."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from wickwork.operators.consumer_groups import start_offsets
from wickwork.sources.scratch import materialize
from wickwork.sources.tables import VersionedTable
from wickwork.sources.topics import Topic


def store_start_offsets(
    commits: DataFrame, messages: DataFrame, table: VersionedTable
) -> DataFrame:
    """Compute and store start offsets per consumer group and partition, and return them with the reason for each.

    The table has one row per group, with `starting_offsets` in the JSON format that Spark's Kafka source expects.
    """
    offsets = materialize(start_offsets(commits, messages), "starts")
    offset_map = map_from_entries(
        sort_array(collect_list(struct("msg_partition", "start_offset")))
    )
    offsets_json = to_json(create_map(F.min("topic"), offset_map)).alias(
        "starting_offsets"
    )
    table.replace(offsets.groupBy("consumer_group").agg(offsets_json))
    return offsets.drop("topic")


def read_stream_for_group(topic: Topic, table: VersionedTable, group: str) -> DataFrame:
    """Stream the topic from a consumer group's stored offsets, or from the earliest offsets if it has none."""
    row = table.read().filter(col("consumer_group") == group).first()
    (offsets,) = json.loads(row.starting_offsets).values() if row else [{}]
    return topic.stream(
        table.spark, {int(partition): offset for partition, offset in offsets.items()}
    )
