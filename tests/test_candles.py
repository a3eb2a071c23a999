"""Tests for candle aggregation on small tick datasets whose results can be verified by hand."""

from tests.builders import at, make_bronze_df, tick
from tests.comparison import collect_rows
from wickwork.operators import candles, sessions
from wickwork.operators.duplicates import deduplicate_events
from wickwork.operators.ticks import usable_ticks
from wickwork.schemas import LOG_ORDER
from wickwork.sources.dataset import Dataset


def test_open_and_close_follow_event_time_or_arrival_order(spark):
    ticks = usable_ticks(
        make_bronze_df(
            spark,
            tick(30, 101.0),
            tick(0, 100.0),
            tick(30, 102.01),
            tick(10, 99.01),
            tick(60),
        )
    )
    assert collect_rows(candles.candles(ticks)) == [
        (
            "AAA",
            at(0),
            at(60),
            100.0,
            102.01,
            99.01,
            102.01,
            400,
            4,
            100.51,
            3.03,
            True,
        ),
        ("AAA", at(60), at(120), 100.0, 100.0, 100.0, 100.0, 100, 1, 100.0, 0.0, False),
    ]
    assert collect_rows(
        candles.candles(ticks, order=LOG_ORDER), "window_start", "open", "close"
    )[0] == (at(0), 101.0, 99.01)


def test_alerts_only_when_rounded_spread_exceeds_threshold(spark):
    highs = {"A": 103.0, "B": 103.004, "C": 103.005}
    payloads = [
        tick(0, price, symbol=symbol)
        for symbol, high in highs.items()
        for price in (100.0, high)
    ]
    ticks = usable_ticks(
        make_bronze_df(
            spark, *payloads, tick(0, 0.0, symbol="D"), tick(1, 50.0, symbol="D")
        )
    )
    assert collect_rows(candles.candles(ticks), "symbol", "spread_pct", "alert") == [
        ("A", 3.0, False),
        ("B", 3.0, False),
        ("C", 3.01, True),
        ("D", 0.0, False),
    ]


def test_minute_rollup_matches_direct_tick_aggregation(spark, awkward_dir):
    ticks = usable_ticks(Dataset(spark, awkward_dir).bronze)
    value_columns = (*candles.OHLCV, "avg_price")
    rolled_up = collect_rows(
        candles.roll_up(candles.minutes_from_ticks(ticks), [60]),
        "symbol",
        "bucket_start",
        *value_columns,
    )
    assert rolled_up == collect_rows(
        candles.candles(ticks, 3_600), "symbol", "window_start", *value_columns
    )


def test_session_window_can_span_multiple_days(spark):
    gap = 6 * 3_600
    session_ticks = [tick(step * gap, 100.0 + step) for step in range(14)]
    ticks = usable_ticks(
        make_bronze_df(spark, *session_ticks, tick(14 * gap + 0.000001))
    )
    assert collect_rows(
        sessions.session_candles(ticks, gap),
        "session_start",
        "session_end",
        "close",
        "avg_price",
    ) == [
        (at(0), at(14 * gap), 113.0, 106.5),
        (at(14 * gap + 0.000001), at(15 * gap + 0.000001), 100.0, 100.0),
    ]


def test_null_event_ids_are_deduplicated_unless_keep_unidentified(spark):
    bronze = make_bronze_df(
        spark, tick(0), tick(1, event_id=None), tick(0), tick(2, event_id=None)
    )
    assert collect_rows(deduplicate_events(bronze), "kafka_offset") == [(0,), (1,)]
    assert collect_rows(
        deduplicate_events(bronze, keep_unidentified=True), "kafka_offset"
    ) == [(0,), (1,), (3,)]
