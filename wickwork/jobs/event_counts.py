"""Approximate distinct event counts per ingestion date from stored sketches, to detect mass duplication cheaply."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from wickwork.functions.times import utc_date
from wickwork.jobs.progress import BronzeProgress
from wickwork.sources.tables import VersionedTable

# A HyperLogLog sketch of 2**16 registers takes 64 KB and has a standard error of 0.4 percent.
_SKETCH_BITS = 16


def update_event_sketches(bronze: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge rows ingested since the last run into one stored sketch per date, and return the sketches.

    Sketches are recomputed for dates that received backdated rows from a backfill.
    """
    progress = BronzeProgress.of(table)
    day = utc_date("ingestion_timestamp")
    backdated, increments = progress.compare(bronze)
    is_pending = (
        progress.is_new() | day.isin(*backdated) if backdated else progress.is_new()
    )
    sketches = (
        bronze.filter(is_pending & col("event_id").isNotNull())
        .groupBy(day.alias("ingestion_date"))
        .agg(
            count("*").alias("row_count"),
            # Hash first because the sketch skips empty strings, which are valid IDs.
            hll_sketch_agg(xxhash64("event_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    if table.exists():
        existing = table.read().filter(~col("ingestion_date").isin(list(backdated)))
        sketches = (
            sketches.unionByName(existing)
            .groupBy("ingestion_date")
            .agg(
                F.sum("row_count").alias("row_count"),
                hll_union_agg("sketch").alias("sketch"),
            )
        )
    table.replace(
        sketches,
        load=reduce(
            BronzeProgress.after, increments, progress.recounted(backdated)
        ).as_load(),
    )
    return table.read()


def distinct_event_counts(sketches: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct event counts, both daily and cumulative.

    Expects one sketch row per date.
    """
    cumulative_window = Window.orderBy("ingestion_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "ingestion_date",
        "row_count",
        F.sum("row_count").over(cumulative_window).alias("rows_to_date"),
        hll_sketch_estimate("sketch").alias("distinct_events"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )
