"""Streaming tests across micro-batches and restarts. Each use of `run` restarts from the test's checkpoint."""

import json
import logging

import pytest

from tests.builders import (
    DAY,
    TopicFeeder,
    at,
    make_bronze_df,
    make_bronze_row,
    make_df,
    read_output_lines,
    make_message,
    symbols,
    tick,
)
from tests.comparison import collect_rows, fetch_sql_rows, collect_values
from wickwork.jobs.gates import QualityGateError
from wickwork.jobs.gold import build_daily_candles
from wickwork.operators.suite import Between
from wickwork.plans import live
from wickwork.sources.files import Location
from wickwork.sources.tables import AppendTable, BronzeTable, read_table
from wickwork.streaming import alerts, dedup, flow, live_tables, windows
from wickwork.streaming.guarded import GuardedAlerts, diverting_future_ticks
from wickwork.streaming.ingest import follow_bronze, ingest_bronze
from wickwork.streaming.recovery import recover_bronze
from wickwork.streaming.runner import StreamRun


@pytest.fixture
def feed(tmp_path) -> TopicFeeder:
    return TopicFeeder(tmp_path / "topic")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def advance(spark, feed, run, output):
    """Return a function that sends ticks, runs an operator from its checkpoint and returns all output so far."""

    def send_and_run(operator, *payloads: dict):
        feed.send(*payloads)
        return run.append(operator(feed.topic.stream(spark)), output)

    return send_and_run


def clock(seconds: float) -> dict:
    """Return a tick for a dummy symbol, used only to advance the watermark."""
    return tick(seconds, symbol="CLOCK")


def test_ingestion_writes_each_row_exactly_once(
    spark, feed, run, output, crash, caplog
):
    feed.send(tick(0), b"not json")
    with crash(after="/output/ingestion_date="):
        ingest_bronze(spark, feed.topic, output, run)
    feed.deliver([make_message(50, tick(1, 0.5)), make_message(50, tick(1, 0.5))])
    with caplog.at_level(logging.INFO, "wickwork"):
        assert collect_values(
            ingest_bronze(spark, feed.topic, output, run), "kafka_offset"
        ) == [0, 1, 50, 50]
    assert "'price_range': 2" in caplog.text


def test_ingestion_with_new_checkpoint_resumes_after_stored_offsets(
    spark, feed, run, output
):
    AppendTable(spark, output).append(make_bronze_df(spark, tick(0), tick(1)))
    feed.deliver(
        [
            make_message(1, tick(1)),
            make_message(2, tick(2)),
            make_message(0, tick(3), partition=1),
        ]
    )
    bronze_df = ingest_bronze(spark, feed.topic, output, run, after_stored=True)
    assert collect_rows(bronze_df, "kafka_partition", "kafka_offset") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
    ]


def test_candle_includes_late_ticks_within_watermark_and_is_emitted_once(
    spark, feed, run, output, tmp_path, crash
):
    def run_and_collect_candles():
        candles_df = alerts.run_price_alerts(spark, feed.topic, output, run)
        return collect_rows(
            candles_df, "window_start", "open", "close", "tick_count", "alert"
        )

    feed.send(tick(30, 100.0), b"not json", tick(69.999, 50.0))
    assert run_and_collect_candles() == []
    feed.send(tick(5, 104.0), tick(70, 50.0))
    with crash(before="/output/log/"):
        run_and_collect_candles()
    feed.send(tick(6, 1.0), tick(130))
    assert run_and_collect_candles() == [
        (at(0), 100, 104, 2, True),
        (at(60), 50, 50, 2, False),
    ]

    assert read_output_lines(tmp_path / "output" / "log") == [
        "📊 CANDLE | AAA | Window: 15:01:00-15:02:00 | O:50.0 H:50.0 L:50.0 C:50.0 | Avg:50.0 | Vol:200 | Spread:0.0%",
        "🚨 ALERT | AAA | Window: 15:00:00-15:01:00 | O:100.0 H:104.0 L:100.0 C:104.0"
        " | Avg:102.0 | Vol:200 | Spread:4.0%",
    ]
    records = [
        json.loads(line) for line in read_output_lines(tmp_path / "output" / "records")
    ]
    assert [(len(record), record["window"]) for record in records] == [
        (11, "15:00:00-15:01:00"),
        (11, "15:01:00-15:02:00"),
    ]


def test_spike_detection_uses_complete_minute_window(spark, feed, run, output):
    feed.send(tick(0, 110.0), tick(1, 103.0, symbol="ON_THE_LIMIT"))
    assert alerts.run_spike_alerts(spark, feed.topic, output, run).isEmpty()
    feed.deliver([make_message(0, tick(0, 110.0))])
    feed.send(tick(2, 100.0), tick(3, 97.0, symbol="ON_THE_LIMIT"), clock(70))
    assert collect_rows(alerts.run_spike_alerts(spark, feed.topic, output, run)) == [
        (0, 0, "AAA", at(0), 110, 105)
    ]


def test_dedup_state_expires_after_watermark_delay(advance):
    advance(
        windows.unique_ticks,
        tick(0, event_id="x"),
        tick(0, event_id="x"),
        tick(1, event_id=None),
    )
    advance(windows.unique_ticks, tick(9, event_id="x"), tick(100, event_id="y"))
    deduped_df = advance(
        windows.unique_ticks, tick(101, event_id="x"), tick(102, event_id="y")
    )
    assert collect_rows(deduped_df, "event_id", "event_time") == [
        ("x", at(0)),
        ("x", at(101)),
        ("y", at(100)),
    ]


def test_dedup_emits_one_unmodified_tick_per_event_id(spark, awkward_dir):
    query = "SELECT event_id, symbol, price, volume, event_time FROM live_ticks WHERE event_id IS NOT NULL"
    ticks = set(fetch_sql_rows(query, awkward_dir))
    deduped_rows = collect_rows(live.stream_dedup_ticks(spark, awkward_dir))
    assert set(deduped_rows) <= ticks
    assert [row[0] for row in deduped_rows] == sorted({row[0] for row in ticks})


def test_tick_resent_after_restart_is_counted_once(advance):
    advance(windows.deduplicated_candles, tick(1, 100.0), tick(2, 101.0, event_id=None))
    candles_df = advance(
        windows.deduplicated_candles,
        tick(1, 999.0),
        tick(2, 102.0, event_id=None),
        clock(70),
    )
    assert collect_rows(candles_df) == [("AAA", at(0), 100, 102, 100, 102, 300, 3, 101)]


def test_late_tick_merges_two_open_sessions(advance):
    assert advance(windows.session_candles, tick(0, 100.0), tick(35, 102.0)).isEmpty()
    sessions_df = advance(windows.session_candles, tick(28, 99.0), clock(75))
    assert collect_rows(sessions_df) == [
        ("AAA", at(0), at(65), 100, 102, 99, 102, 300, 3)
    ]


def test_hourly_candle_retains_closed_minute_windows_across_restart(advance):
    assert advance(
        windows.hourly_candles, tick(0, 100.0), tick(1, 110.0), tick(600, 105.0)
    ).isEmpty()
    hourly_df = advance(windows.hourly_candles, tick(3_599, 90.0), clock(3_610))
    assert collect_rows(hourly_df) == [("AAA", at(0), 100, 110, 90, 90, 400, 4, 3, 1)]


def test_sliding_windows_detect_price_move_across_minute_boundary(advance):
    advance(windows.sliding_alerts, tick(35, 100.0))
    alerts_df = advance(windows.sliding_alerts, tick(75, 104.0), clock(200))
    assert collect_rows(alerts_df, "window_start", "spread_pct") == [
        (at(20), 4),
        (at(30), 4),
    ]


def test_symbol_inactivity_is_reported_once_without_waiting_for_its_next_tick(advance):
    assert advance(windows.silences, tick(0, None), clock(200), clock(310)).isEmpty()
    assert collect_rows(advance(windows.silences, clock(310.000001))) == [
        ("AAA", at(0), at(300))
    ]
    assert collect_rows(advance(windows.silences, tick(400))) == [
        ("AAA", at(0), at(300))
    ]


def test_older_tick_does_not_overwrite_latest_price(spark, feed, run, output):
    feed.send(tick(10, 101.0), tick(10, 200.0, symbol="BBB"))
    feed.send(tick(5, 99.0), tick(11, 201.0, symbol="BBB"), tick(12, 0.0))
    prices_df = live_tables.run_latest_prices(spark, feed.topic, output, run)
    assert collect_rows(prices_df, "symbol", "price") == [("AAA", 101), ("BBB", 201)]


def test_replayed_batch_is_not_counted_twice(spark, feed, run, output, crash):
    def run_metrics():
        return live_tables.run_quality_metrics(
            spark, feed.topic, symbols(spark, "AAA"), output, run
        )

    feed.send(tick(0), tick(1, 0.5))
    feed.send(tick(2, symbol="X"), None)
    with crash(after="version=", skip=1):
        run_metrics()
    assert collect_rows(run_metrics()) == [(at(0), 4, 1, 1, 1, 1, 1, 0, 1)]


def test_daily_candles_update_from_bronze_and_accept_arbitrarily_late_ticks(
    spark, feed, run, output, tmp_path
):
    def ingest_and_collect_candles(*payloads: dict):
        feed.send(*payloads)
        ingest_bronze(
            spark, feed.topic, f"{tmp_path}/bronze", StreamRun(f"{tmp_path}/ingestion")
        )
        candles_df = live_tables.run_daily_candles(
            spark, f"{tmp_path}/bronze", output, run
        )
        return collect_rows(candles_df, "last_tick_time", "open", "close", "tick_count")

    assert ingest_and_collect_candles(tick(10, 101.0), tick(9 * DAY, 50.0)) == [
        (at(10), 101, 101, 1),
        (at(9 * DAY), 50, 50, 1),
    ]
    assert ingest_and_collect_candles(tick(5, 99.0)) == [
        (at(10), 99, 101, 2),
        (at(9 * DAY), 50, 50, 1),
    ]


def test_medallion_pipeline_recovers_from_crash_at_any_stage(
    spark, feed, run, output, crash
):
    def run_pipeline():
        return flow.run_medallion_pipeline(
            spark, feed.topic, symbols(spark, "AAA"), output, run
        )

    feed.send(tick(5, 101.0), tick(5, 999.0), b"oops", tick(6, symbol="X"))
    for stage in ("quarantine", "silver", "gold"):
        with crash(after=f"/output/{stage}/"):
            run_pipeline()
    feed.send(tick(5, 999.0), tick(7, 103.01, timestamp="soon"))

    assert collect_rows(run_pipeline(), "open", "close", "tick_count", "avg_price") == [
        (103.01, 101, 2, 102.01)
    ]
    row_counts = {
        name: read_table(spark, f"{output}/{name}").count()
        for name in ("bronze", "quarantine", "silver")
    }
    assert row_counts == {"bronze": 6, "quarantine": 2, "silver": 2}
    assert collect_values(
        build_daily_candles(read_table(spark, f"{output}/silver"), f"{output}/rebuilt"),
        "close",
    ) == [101]


def test_medallion_pipeline_aborts_before_gold_if_silver_check_fails(
    spark, feed, run, tmp_path, monkeypatch
):
    feed.send(tick(0))
    monkeypatch.setattr(flow, "value_checks", lambda listed: [Between("price", (1, 2))])
    with pytest.raises(QualityGateError):
        flow.run_medallion_pipeline(
            spark, feed.topic, symbols(spark, "AAA"), str(tmp_path), run
        )
    assert (tmp_path / "silver").exists() and not (tmp_path / "gold").exists()


def test_continuous_run_finishes_current_batch_before_stopping(spark, feed, tmp_path):
    run = StreamRun(
        f"{tmp_path}/checkpoint", continuous=True, stop_file=f"{tmp_path}/stop"
    )
    batch_sizes = []

    def process_batch(batch_df, load_id: str) -> None:
        (tmp_path / "stop").touch()
        run.stop.wait(2.5)
        batch_sizes.append(batch_df.count())

    feed.send(tick(0), tick(1))
    run.for_each_batch(feed.topic.stream(spark), process_batch)
    StreamRun(run.checkpoint).for_each_batch(feed.topic.stream(spark), process_batch)
    assert batch_sizes == [2]


@pytest.mark.parametrize(
    "operator, column",
    [
        (windows.alert_candles, "window_start"),
        (windows.unique_ticks, "event_time"),
        (windows.silences, "last_tick_time"),
    ],
)
def test_initial_watermark_accepts_extreme_event_times(advance, operator, column):
    times = [
        years * 365 * DAY + hours * 3_600
        for years in (-300, -56, 400)
        for hours in (0, 2)
    ]
    result_df = advance(operator, *map(tick, times), clock(times[-1] + DAY))
    assert collect_values(result_df.filter("symbol = 'AAA'"), column) == list(
        map(at, times)
    )


def test_dedup_job_retains_ids_for_watermark_delay_and_drops_late_ticks(
    spark, feed, run, output, crash
):
    feed.send(tick(0, event_id="x"), tick(0, event_id="x"), tick(1, event_id=None))
    feed.send(tick(9, event_id="x"), tick(100, event_id="y"))
    with crash(before="/recent/", skip=1):
        dedup.run_tick_deduplication(spark, feed.topic, output, run)
    feed.send(
        tick(101, event_id="x"), tick(102, event_id="y"), tick(50, event_id="late")
    )
    deduped_df = dedup.run_tick_deduplication(spark, feed.topic, output, run)
    assert collect_rows(deduped_df, "event_id", "event_time") == [
        ("x", at(0)),
        ("x", at(101)),
        ("y", at(100)),
    ]


def test_diverted_future_tick_does_not_advance_watermark(
    spark, feed, run, output, tmp_path
):
    for minute in range(5):
        future_messages = [make_message(99, tick(DAY), sent=60)] * (minute == 1)
        feed.deliver(
            [
                make_message(minute, tick(60 * minute), sent=60 * minute),
                *future_messages,
            ]
        )
    with diverting_future_ticks(spark, feed.topic, run, f"{tmp_path}/future") as topic:
        deduped_df = run.append(windows.unique_ticks(topic.stream(spark)), output)
    assert collect_values(deduped_df, "event_time") == [
        at(60 * minute) for minute in range(5)
    ]
    assert collect_values(read_table(spark, f"{tmp_path}/future"), "msg_offset") == [99]


def test_guarded_alerts_account_for_every_tick_across_crashes(
    spark, feed, run, output, crash
):
    feed.deliver(
        [
            make_message(0, tick(10, 100.0)),
            make_message(1, tick(10.000001)),
            make_message(2, tick(DAY)),
        ]
    )
    feed.deliver(
        [make_message(3, tick(5, 104.0), sent=70), make_message(4, tick(70), sent=70)]
    )
    feed.deliver(
        [make_message(5, tick(6, 1.0), sent=130), make_message(6, tick(130), sent=130)]
    )
    for stage, skip in (("future", 0), ("open", 1), ("late", 0)):
        with crash(after=f"/output/{stage}/", skip=skip):
            GuardedAlerts(spark, output).run(feed.topic, run)
    candles_df = GuardedAlerts(spark, output).run(feed.topic, run)
    assert collect_rows(candles_df, "window_start", "close", "tick_count") == [
        (at(0), 104, 2),
        (at(60), 100, 1),
    ]
    assert collect_values(read_table(spark, f"{output}/future"), "msg_offset") == [1, 2]
    assert collect_values(read_table(spark, f"{output}/late"), "msg_offset") == [5]
    assert collect_values(candles_df.filter("alert"), "window_start") == [at(0)]


def test_replay_resumes_from_interrupted_hour(spark, feed, output, crash):
    feed.deliver(
        make_message(hour, tick(3_600 * hour), sent=3_600 * hour) for hour in range(4)
    )
    with crash(before="/output/candles/", skip=2):
        GuardedAlerts(spark, output).replay(feed.topic.read(spark))
    candles_df = GuardedAlerts(spark, output).replay(feed.topic.read(spark))
    assert collect_rows(candles_df, "window_start", "tick_count") == [
        (at(3_600 * hour), 1) for hour in range(3)
    ]


def test_follow_bronze_finds_new_loads_of_any_date_without_listing_old_loads(
    spark, tmp_path, monkeypatch
):
    table = BronzeTable(spark, f"{tmp_path}/bronze")
    batch_offsets = []
    run = StreamRun(f"{tmp_path}/checkpoint", continuous=True, interval="0 seconds")
    for offset in range(3):
        table.append(make_df(spark, [make_bronze_row(offset, tick(0))]))

    def process_batch(batch_df, load_id: str) -> None:
        batch_offsets.append(collect_values(batch_df, "kafka_offset"))
        if len(batch_offsets) == 1:
            table.append(
                make_df(
                    spark,
                    [
                        make_bronze_row(3, tick(0)),
                        make_bronze_row(4, tick(0), ingested=-DAY),
                    ],
                )
            )
        else:
            run.stop.set()

    original_find, listed_paths = Location.find, []
    monkeypatch.setattr(
        Location,
        "find",
        lambda *args: listed_paths.extend(original_find(*args)) or original_find(*args),
    )
    follow_bronze(spark, f"{tmp_path}/bronze", run, process_batch, None)
    assert batch_offsets == [[0, 1, 2], [3, 4]] and not any(
        "part=" in path for path in listed_paths
    )


def test_recovery_writes_each_offset_and_event_exactly_once_after_crash(
    spark, feed, run, output, tmp_path, crash
):
    BronzeTable(spark, output).append(
        make_df(spark, [make_bronze_row(0, tick(0)), make_bronze_row(2, tick(2))])
    )
    feed.send(*map(tick, range(4)))
    feed.deliver(
        [make_message(3, tick(3)), make_message(4, None), make_message(4, None)]
    )
    backfill_df = make_bronze_df(spark, tick(3), tick(9), tick(8, None))
    rejected_table = AppendTable(spark, f"{tmp_path}/rejected")
    with crash(after="/output/", skip=1):
        recover_bronze(spark, feed.topic, output, run, backfill_df, rejected_table)
    for _ in range(2):
        recover_bronze(spark, feed.topic, output, run, backfill_df, rejected_table)
    assert collect_values(read_table(spark, output), "kafka_offset") == [
        None,
        0,
        1,
        2,
        3,
        4,
    ]
    assert rejected_table.read().count() == 1
