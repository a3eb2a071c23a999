"""Regression tests for physical plan properties that drive cost at scale and that a small change can break."""

import pytest

from wickwork.plans import all_queries
from wickwork.sources.dataset import Dataset
from wickwork.streaming.dedup import get_new_ticks
from wickwork.streaming.windows import get_ticks_with_event_id


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that runs a named query and returns its final physical plan."""

    def explain(name: str) -> str:
        result_df = all_queries()[name](spark, sample_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_candles_use_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of("minute_candles")
    assert plan.count("Exchange") == 1 and "partial_min_by" in plan
    assert "PushedFilters: [IsNotNull(" in plan and "event_id" not in plan


def test_filters_do_not_repeat_payload_decoding(plan_of):
    plan = plan_of("record_time_candle_diff")
    assert plan.count("from_json") == 1 and plan.count("split(") == 1


def test_deduplication_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of("dedup_ticks")
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


@pytest.mark.parametrize(
    "name, column",
    [
        ("moving_average_bands", "price"),
        ("ema_trend_signals", "price"),
        ("tick_contract_report", "msg_value"),
    ],
)
def test_branches_share_one_scan(plan_of, name, column):
    assert (
        sum(
            "FileScan" in line and column in line for line in plan_of(name).splitlines()
        )
        == 1
    )


def test_id_conflicts_use_two_shuffles_one_scan_and_no_join(plan_of):
    plan = plan_of("event_id_conflicts")
    assert (
        plan.count("Exchange") == 2
        and plan.count("FileScan") == 1
        and "Join" not in plan
    )


def test_micro_batch_deduplication_uses_partial_aggregation_and_no_python_udf(
    spark, sample_dir, capsys
):
    seen_ids_df = spark.createDataFrame([("x",)], "event_id string")
    get_new_ticks(
        get_ticks_with_event_id(Dataset(spark, sample_dir).messages), seen_ids_df
    ).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan and "Python" not in plan
