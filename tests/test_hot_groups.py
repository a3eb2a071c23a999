"""Tests for skew handling: operators return the same results when large groups are split into many slices."""

import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, when

from tests.builders import make_bronze_df, tick
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from wickwork.operators import (
    consumer_groups,
    drawdown,
    duplicates,
    lateness,
    returns,
    shifts,
    tick_series,
)
from wickwork.operators.components import connected_components
from wickwork.operators.correlations import compute_correlations
from wickwork.operators.joins import lookup_join, prefilter_by_keys, salted_join
from wickwork.operators.ordering import ROWS_PER_SLICE, RangeSlices
from wickwork.operators.range_bars import build_range_bars
from wickwork.operators.ticks import clean_ticks, priced_ticks, usable_ticks
from wickwork.plans import all_queries
from wickwork.session import session_settings
from wickwork.sources.dataset import Dataset

SMALL_SLICE_OPTIONS = {"rows_per_slice": 3}


def get_priced_ticks(data: Dataset):
    return priced_ticks(data.bronze, data.listed)


SLICED_QUERIES = {
    "feed_distribution_shift": lambda data: shifts.measure_distribution_shifts(
        data.bronze, data.listed, **SMALL_SLICE_OPTIONS
    ),
    "consumer_commit_delay": lambda data: consumer_groups.commit_delays(
        data.table("consumer_commits"), data.messages, **SMALL_SLICE_OPTIONS
    ),
    "running_vwap": lambda data: tick_series.running_vwap(
        clean_ticks(data.bronze, data.listed), **SMALL_SLICE_OPTIONS
    ),
    "volume_bars": lambda data: tick_series.volume_bars(
        clean_ticks(data.bronze, data.listed), **SMALL_SLICE_OPTIONS
    ),
    "realized_volatility": lambda data: tick_series.realized_volatility(
        get_priced_ticks(data), **SMALL_SLICE_OPTIONS
    ),
    "time_weighted_prices": lambda data: tick_series.time_weighted_prices(
        get_priced_ticks(data), **SMALL_SLICE_OPTIONS
    ),
    "max_drawdown": lambda data: drawdown.max_drawdown(
        get_priced_ticks(data), rows_per_slice=1
    ),
    "duplicate_ticks": lambda data: duplicates.find_duplicates(
        data.bronze, **SMALL_SLICE_OPTIONS
    ),
    "late_ticks": lambda data: lateness.late_ticks(
        data.messages, **SMALL_SLICE_OPTIONS
    ),
    "consumer_rewinds": lambda data: consumer_groups.find_rewinds(
        data.table("consumer_commits"), **SMALL_SLICE_OPTIONS
    ),
    "return_correlations": lambda data: compute_correlations(
        returns.period_returns(get_priced_ticks(data)), 6, 2, 7
    ),
}


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_sliced_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        SLICED_QUERIES[name](Dataset(spark, awkward_dir)),
        all_queries()[name],
        awkward_dir,
    )


def test_range_slices_split_only_hot_key_even_with_tied_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(60_000).select(key.alias("key"), lit(0).alias("time"), "id")
    slices = RangeSlices(df, ["key"], ["time", "id"], rows_per_slice=100)
    slice_sizes = collect_rows(slices.rows.groupBy("key", "slice").count())
    assert max(size for *_, size in slice_sizes) < 4_000
    assert {key for key, slice_id, _ in slice_sizes if slice_id > 0} == {-1}


def test_range_slices_deduplicate_and_count_identical_rows(spark):
    df = spark.range(30_000).select(
        lit("AAA").alias("key"), greatest("id", lit(9_999)).alias("time")
    )
    slices = RangeSlices(df, ["key"], ["time"], rows_per_slice=100)
    assert_rows_equal(slices.rows.agg(count("*"), F.sum("copies")), [(20_001, 30_000)])


def reference_range_bars(ticks: list[tuple]) -> list[tuple]:
    """Build the expected range bars from sorted (symbol, date, time, price) tuples using exact fractions."""
    bars = []
    for group_key, group_ticks in groupby(ticks, lambda row: row[:2]):
        ticks_by_bar = [[]]
        for *_, time, price in group_ticks:
            ticks_by_bar[-1].append((time, price))
            prices = [Fraction(str(price)) for _, price in ticks_by_bar[-1]]
            if max(prices) > Fraction("1.03") * min(prices):
                ticks_by_bar.append([])
        for bar_id, bar_ticks in enumerate(filter(None, ticks_by_bar), 1):
            times, prices = zip(*bar_ticks)
            ohlc = (prices[0], max(prices), min(prices), prices[-1])
            bars.append(
                (
                    *group_key,
                    bar_id,
                    times[0],
                    times[-1],
                    *ohlc,
                    len(bar_ticks),
                    bar_id < len(ticks_by_bar),
                )
            )
    return bars


@pytest.mark.parametrize(
    "tables, rows_per_slice", [("sample_dir", ROWS_PER_SLICE), ("awkward_dir", 3)]
)
def test_range_bars_match_reference_implementation(
    spark, request, tables, rows_per_slice
):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT DISTINCT ON (symbol, place) symbol, trade_date, event_time, price FROM priced"
    ticks = fetch_sql_rows(f"{sql} ORDER BY symbol, place", data_dir)
    assert_rows_equal(
        build_range_bars(
            get_priced_ticks(Dataset(spark, data_dir)), rows_per_slice=rows_per_slice
        ),
        reference_range_bars(ticks),
    )


@pytest.mark.parametrize(
    "steps", [(-1, 1), (1,), (-9, -2, 0, 0, 2, 9)], ids=["calm", "ramp", "wild"]
)
def test_range_bars_span_slices_and_arrow_batches(spark, steps):
    rng = random.Random(3)
    price_level = 400
    payloads = []
    for second in range(1_500):
        price_level += rng.choice(steps)
        payloads.append(tick(second, price_level / 2))
    ticks_df = usable_ticks(make_bronze_df(spark, *payloads))
    expected = reference_range_bars(
        collect_rows(ticks_df, "symbol", "trade_date", "event_time", "price")
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_rows_equal(build_range_bars(ticks_df, rows_per_slice=40), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_above_broadcast_limit(
    spark, awkward_dir, how
):
    data = Dataset(spark, awkward_dir)
    df = data.bronze.select("symbol", "kafka_offset")
    salted_df = lookup_join(df, data.listed, ["symbol"], how, limit_bytes=0)
    assert collect_rows(salted_df) == collect_rows(df.join(data.listed, "symbol", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(18_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    key_counts_df = df.groupBy("key").count().filter("key < 100")
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "6", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = salted_join(df, key_counts_df, ["key"], "count", "id", "left")
        fallback_df = lookup_join(
            df, key_counts_df, ["key"], "left", limit_bytes=0, load="count"
        )
        assert (
            collect_rows(joined_df)
            == collect_rows(fallback_df)
            == collect_rows(df.join(key_counts_df, "key", "left"))
        )
        assert (
            max(
                collect_values(
                    joined_df.filter("key = -1").groupBy(spark_partition_id()).count(),
                    "count",
                )
            )
            < 2_400
        )


def test_prefilter_applies_only_to_small_key_sets(spark):
    stored_df = spark.range(1_000)
    keys_df = spark.range(3)
    assert collect_values(
        prefilter_by_keys(stored_df, keys_df, "id", wanted_rows=3), "id"
    ) == [0, 1, 2]
    assert prefilter_by_keys(stored_df, keys_df, "id", wanted_rows=500) is stored_df


def test_connected_components_resolve_long_chains(spark):
    nodes = [f"S{index:03d}" for index in range(120)]
    chain = random.Random(5).sample(nodes[:100], 100)
    edges = [*zip(chain, chain[1:]), *[(nodes[119], node) for node in nodes[100:119]]]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    assert collect_rows(components_df) == [
        (node, nodes[0] if node < nodes[100] else nodes[100]) for node in nodes
    ]
    assert (
        collect_values(
            connected_components(spark.createDataFrame([], "a string, b string")),
            "node",
        )
        == []
    )
