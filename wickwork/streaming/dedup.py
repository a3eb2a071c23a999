"""Skew-resistant stream deduplication: a heavily duplicated event ID cannot overload a single task."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros

from wickwork.functions.times import MICROS_PER_SECOND
from wickwork.operators.lateness import WATERMARK_SECONDS
from wickwork.operators.ordering import first_per_key
from wickwork.sources.tables import AppendTable, VersionedTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun
from wickwork.streaming.windows import get_ticks_with_event_id


def run_tick_deduplication(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Append one tick per event ID to the `ticks` table under `output`, and return that table.

    Equivalent to `windows.unique_ticks`, but avoids Spark's stateful deduplication, which shuffles all duplicates of
    an ID to one task. Each batch is pre-aggregated before the shuffle, and the `recent` table holds the state:
    an ID is retained until the watermark passes its event time plus the delay. Ticks behind the watermark are dropped.
    """
    ticks_table = AppendTable(spark, f"{output}/ticks")
    state_table = VersionedTable(spark, f"{output}/recent")
    delay_micros = delay_seconds * MICROS_PER_SECOND
    event_micros = unix_micros("event_time")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        last_load_id, watermark = (
            json.loads(state_table.last_load)
            if state_table.exists()
            else (None, -(2**62))
        )
        if load_id == last_load_id:
            return
        seen_events = (
            state_table.read()
            if state_table.exists()
            else batch.select("event_id", "event_time").limit(0)
        )
        new_ticks = ticks_table.append(
            get_new_ticks(batch.filter(event_micros >= watermark), seen_events), load_id
        )
        watermark = new_ticks.agg(
            greatest(F.max(event_micros) - delay_micros, lit(watermark))
        ).first()[0]
        retained_events = seen_events.union(
            new_ticks.select(*seen_events.columns)
        ).filter(event_micros + delay_micros >= watermark)
        state_table.replace(retained_events, load=json.dumps([load_id, watermark]))

    ticks = get_ticks_with_event_id(topic.stream(spark))
    run.for_each_batch(ticks, process_batch)
    return ticks_table.read(ticks.schema)


def get_new_ticks(ticks: DataFrame, seen_events: DataFrame) -> DataFrame:
    """Return the earliest tick for each event ID that is not in `seen_events`."""
    return first_per_key(ticks, ["event_id"], ["event_time"]).join(
        seen_events, "event_id", "left_anti"
    )
