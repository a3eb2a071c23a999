"""Tests for the CLI, run in-process with the shared test Spark session."""

import os
import signal
import threading
import time

import pytest

from tests.builders import TopicFeeder, read_output_lines, symbols, tick
from tests.comparison import collect_rows, collect_values
from wickwork.cli import main
from wickwork.plans import all_queries
from wickwork.session import DEFAULT_SETTINGS, session_settings
from wickwork.sources.tables import read_table
from wickwork.sources.topics import FolderTopic


@pytest.fixture
def wickwork(spark, tmp_path):
    """Yield a CLI runner that expands `~` to the test's temp directory and returns the exit code."""
    with session_settings(spark, DEFAULT_SETTINGS):
        yield lambda command: main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
        )


@pytest.fixture
def feed(spark, tmp_path) -> TopicFeeder:
    symbols(spark, "AAA").write.parquet(f"{tmp_path}/symbols")
    feeder = TopicFeeder(tmp_path / "topic")
    feeder.send(tick(0, 100.0), tick(1, 102.0), tick(90, 101.0))
    return feeder


def test_pipeline_runs_from_topic_through_quality_gate_to_gold(
    spark, wickwork, feed, tmp_path, capsys
):
    ingest_cmd = "ingest --topic ~/topic --bronze ~/bronze --checkpoint ~/checkpoint"
    gate_cmd = "gate --bronze ~/bronze --symbols list:AAA,BBB,AAA"
    assert wickwork(gate_cmd) == 1
    assert wickwork(ingest_cmd) == 0
    assert wickwork("inspect --bronze ~/bronze") == 0
    assert tick(0)["event_id"] in capsys.readouterr().out
    assert wickwork(f"{gate_cmd} --silver ~/silver") == 0
    assert (
        wickwork("build-gold --silver ~/silver --output ~/gold --dates 2025-03-04") == 0
    )
    assert collect_rows(read_table(spark, f"{tmp_path}/gold"), "open", "close") == [
        (100, 101)
    ]

    feed.send(tick(100, -1.0))
    assert wickwork("catch-up --topic ~/topic --bronze ~/bronze") == 0
    assert wickwork(gate_cmd) == 1


def test_maintenance_commands_run_on_flow_output(
    spark, wickwork, feed, awkward_dir, tmp_path, capsys
):
    assert (
        wickwork(
            "flow --topic ~/topic --symbols ~/symbols --output ~ --checkpoint ~/checkpoint"
        )
        == 0
    )
    rebuild_cmd = (
        "build-silver --bronze ~/bronze --symbols ~/symbols --silver ~/rebuilt"
    )
    assert wickwork(rebuild_cmd) == 0
    assert (
        wickwork(
            f"backfill --delivery {awkward_dir}/drifted_ticks.parquet --bronze ~/bronze --rejected ~/bad"
        )
        == 0
    )
    assert wickwork(rebuild_cmd) == 0
    assert read_table(spark, f"{tmp_path}/rebuilt").count() > 3
    assert wickwork("export-candles --bronze ~/bronze --output ~/records") == 0
    assert len(read_output_lines(tmp_path / "records")) > 2
    assert wickwork("obsolete --table ~/rebuilt") == 0
    assert capsys.readouterr().out == f"{tmp_path}/rebuilt/version=000000000001\n"


def test_alerts_command_applies_options(spark, wickwork, feed, tmp_path):
    options = "--threshold 1.5 --delay 30 --notify ~/alerts"
    assert (
        wickwork(
            f"alerts --topic ~/topic --output ~/out --checkpoint ~/checkpoint {options}"
        )
        == 0
    )
    assert collect_rows(
        read_table(spark, f"{tmp_path}/out/candles"), "spread_pct", "alert"
    ) == [(2, True)]
    notifications = collect_rows(
        FolderTopic(f"{tmp_path}/alerts").read(spark), "msg_key", "msg_value"
    )
    assert notifications == [
        (b"AAA", record.encode())
        for record in read_output_lines(tmp_path / "out" / "records")
    ]


STREAM_ARGS = "--checkpoint ~/checkpoint --output ~/out"
TOPIC_ARGS = "--topic DATA/tick_messages.parquet"
BRONZE_ARGS = "--bronze DATA/bronze_ticks.parquet"
SYMBOLS_ARGS = "--symbols DATA/listed_symbols.parquet"


@pytest.mark.parametrize(
    "line, table",
    [
        (f"consume {TOPIC_ARGS} {STREAM_ARGS}", "out/processed"),
        (f"resume {TOPIC_ARGS} --commits ~/commits {STREAM_ARGS}", "commits"),
        (f"guarded-alerts {TOPIC_ARGS} {STREAM_ARGS} --lead 60", "out/candles"),
        (f"dedup {TOPIC_ARGS} {STREAM_ARGS} --future ~/future", "future"),
        (f"replay {TOPIC_ARGS} --target ~/ticks --output ~/out", "out/replayed"),
        (
            f"start-offsets {TOPIC_ARGS} --commits DATA/consumer_commits.parquet --output ~/out",
            "out",
        ),
        (f"spikes {TOPIC_ARGS} {STREAM_ARGS}", "out"),
        (f"stream --operator session-candles {TOPIC_ARGS} {STREAM_ARGS}", "out"),
        (f"live-prices {TOPIC_ARGS} {STREAM_ARGS} --batch-limit 2", "out"),
        (f"live-quality {TOPIC_ARGS} {SYMBOLS_ARGS} {STREAM_ARGS}", "out"),
        (f"live-candles {BRONZE_ARGS} {STREAM_ARGS}", "out"),
        (f"gate-batches {BRONZE_ARGS} {SYMBOLS_ARGS} --output ~/out", "out/promoted"),
        (f"quarantine {BRONZE_ARGS} {SYMBOLS_ARGS} --output ~/out", "out/quarantine"),
        (f"dead-letters {TOPIC_ARGS} --output ~/out", "out"),
        (f"compact {BRONZE_ARGS} --output ~/out", "out"),
        (
            f"merge-silver {BRONZE_ARGS} {TOPIC_ARGS} {SYMBOLS_ARGS} --output ~/out",
            "out",
        ),
        (f"load-candles {BRONZE_ARGS} --output ~/out", "out"),
        (f"count-events {BRONZE_ARGS} --output ~/out", "out"),
        ("query --name offset_gaps --data DATA --output ~/out", "out"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_populates_output_table(
    spark, wickwork, awkward_dir, tmp_path, line, table
):
    assert wickwork(line.replace("DATA", awkward_dir)) == 0
    assert not read_table(spark, f"{tmp_path}/{table}").isEmpty()


def test_sigterm_stops_continuous_stream_gracefully(spark, wickwork, feed, tmp_path):
    def send_sigterm_on_first_write() -> None:
        while not (tmp_path / "bronze").exists():
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_on_first_write, daemon=True).start()
    assert (
        wickwork(
            "ingest --topic ~/topic --bronze ~/bronze --checkpoint ~/checkpoint --continuous"
        )
        == 0
    )
    assert collect_values(read_table(spark, f"{tmp_path}/bronze"), "kafka_offset") == [
        0,
        1,
        2,
    ]
    assert (
        tmp_path / "checkpoint" / "commits" / "0"
    ).exists() and not spark.streams.active


def test_publish_delivers_pending_messages_on_sigint(
    spark, wickwork, awkward_dir, tmp_path, monkeypatch
):
    original_send = FolderTopic.send

    def send_with_sigint(topic, messages) -> None:
        signal.raise_signal(signal.SIGINT)
        original_send(topic, messages)

    monkeypatch.setattr(FolderTopic, "send", send_with_sigint)
    assert (
        wickwork(f"publish --quotes {awkward_dir}/feed_quotes.parquet --topic ~/ticks")
        == 0
    )
    assert not FolderTopic(f"{tmp_path}/ticks").read(spark).isEmpty()


def test_queries_command_lists_names_and_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith(".") for line in lines)
