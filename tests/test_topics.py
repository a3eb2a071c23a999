"""Tests for publishing to and consuming from topics. The broker addresses are fake and never contacted."""

import json

import pytest
from pyspark.sql.functions import col, count_distinct, lit, when

from tests.builders import (
    DAY,
    TopicFeeder,
    at,
    make_df,
    read_output_lines,
    make_message,
    make_messages_df,
    tick,
)
from tests.comparison import collect_rows, collect_values
from wickwork.jobs.exports import replay_dead_letters
from wickwork.jobs.group_starts import store_start_offsets, read_stream_for_group
from wickwork.jobs.publish import DeliveryError, publish_quotes
from wickwork.operators.consumer_groups import committed_offsets
from wickwork.operators.payloads import dead_letters
from wickwork.plans import ingestion
from wickwork.schemas import COMMIT_SCHEMA
from wickwork.sources.dataset import Dataset
from wickwork.sources.tables import AppendTable, VersionedTable, read_table
from wickwork.sources.topics import (
    KAFKA_COLUMNS,
    FolderTopic,
    from_kafka_columns,
    open_topic,
)
from wickwork.streaming.consumers import consume_events, resume_consumer_group
from wickwork.streaming.runner import StreamRun


def test_published_payloads_round_trip(spark, awkward_dir):
    field_names = ("symbol", "price", "volume", "timestamp", "event_id")
    for _, key, payload, *values in collect_rows(
        ingestion.publish_ticks(spark, awkward_dir)
    ):
        assert list(json.loads(payload).items()) == list(
            zip(field_names, (key, *values), strict=True)
        )


def test_publish_retry_does_not_duplicate_messages(spark, awkward_dir, tmp_path):
    quotes = Dataset(spark, awkward_dir).table("feed_quotes")
    topic = FolderTopic(f"{tmp_path}/ticks")
    publish_quotes(quotes.filter("quote_id < 300"), topic)
    report = publish_quotes(quotes, topic)

    messages = topic.read(spark)
    assert (
        report.unpublished > 0
        and report.published + report.unpublished == quotes.count()
    )
    assert (
        messages.count()
        == messages.select("msg_offset").distinct().count()
        == report.published
    )
    assert set(
        collect_values(
            messages.groupBy("msg_key").agg(count_distinct("msg_partition").alias("n")),
            "n",
        )
    ) == {1}


def test_failed_publish_raises_delivery_error(spark, awkward_dir, tmp_path):
    (tmp_path / "a-file").touch()
    with pytest.raises(DeliveryError):
        publish_quotes(
            Dataset(spark, awkward_dir).table("feed_quotes"),
            FolderTopic(f"{tmp_path}/a-file/ticks"),
        )


def test_kafka_options_use_earliest_offset_and_idempotent_writes():
    topic = open_topic("kafka://one:9092,two:9092/ticks", batch_limit=500)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    expected_write_options = {
        "topic": "ticks",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert topic.write_options().items() >= expected_write_options.items()
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_kafka_records_map_to_message_schema(spark):
    messages = make_messages_df(spark, tick(0))
    records = messages.toDF(*KAFKA_COLUMNS).select(
        *reversed(KAFKA_COLUMNS), lit(None).alias("headers")
    )
    assert from_kafka_columns(records).schema == messages.schema


def test_events_are_processed_exactly_once_across_restarts(spark, tmp_path, crash):
    feeder = TopicFeeder(tmp_path / "topic")
    output = f"{tmp_path}/out"

    def consume():
        return consume_events(
            spark, feeder.topic, output, StreamRun(f"{tmp_path}/checkpoint")
        )

    feeder.send(tick(0, 101.5), b"not json", tick(0, 999.0), tick(1, event_id=None))
    with crash(before="/out/log/"):
        consume()
    assert not (tmp_path / "out" / "offsets").exists()
    feeder.send(
        tick(30 * DAY, 102.0, event_id="later"), tick(0, 999.0), tick(2, event_id=None)
    )
    feeder.send(None)

    assert collect_values(consume(), "msg_offset") == [0, 3, 4]
    assert collect_values(read_table(spark, f"{output}/duplicates"), "msg_offset") == [
        2,
        5,
        6,
    ]
    assert collect_rows(committed_offsets(read_table(spark, f"{output}/offsets"))) == [
        ("analytics", 0, 8)
    ]
    assert read_output_lines(tmp_path / "out" / "log") == [
        "Processing: AAA @ $100.0 | volume = 100 | event_id = null",
        "Processing: AAA @ $101.5 | volume = 100 | event_id = AAA-1741100400000000",
        "Processing: AAA @ $102.0 | volume = 100 | event_id = later",
    ]


def test_consumer_group_resumes_and_commits_only_after_writing(spark, tmp_path, crash):
    feeder = TopicFeeder(tmp_path / "topic")
    commit_log = AppendTable(spark, f"{tmp_path}/commit-log")
    feeder.deliver(
        [
            make_message(0, tick(0)),
            make_message(1, b""),
            make_message(2, tick(2)),
            make_message(7, tick(3), partition=1),
        ]
    )
    commit = {"consumer_group": "analytics", "msg_partition": 0, "committed_at": at(0)}
    rewind_commits = [
        commit | {"commit_id": 1, "next_offset": 3},
        commit | {"commit_id": 2, "next_offset": 1},
    ]
    commit_log.append(make_df(spark, rewind_commits, COMMIT_SCHEMA))

    def resume(name: str):
        return resume_consumer_group(
            spark,
            feeder.topic,
            commit_log,
            f"{tmp_path}/{name}",
            StreamRun(f"{tmp_path}/{name}/checkpoint"),
        )

    with crash(before="/commit-log/"):
        resume("first")
    assert collect_rows(resume("first")) == [(0, 1, 2, 1, 3), (1, 7, 1, 0, 8)]
    assert collect_values(
        read_table(spark, f"{tmp_path}/first/messages"), "msg_offset"
    ) == [2, 7]
    assert collect_rows(resume("second")) == [(0, None, 0, 0, 3), (1, None, 0, 0, 8)]

    feeder.deliver([make_message(3, tick(4))])
    feeder.deliver([make_message(3, tick(4)), make_message(4, tick(5))])
    assert collect_rows(resume("second"))[0] == (0, 3, 2, 0, 5)
    assert collect_rows(commit_log.read(), "commit_id", "next_offset")[-2:] == [
        (5, 4),
        (6, 5),
    ]


def test_publish_to_non_empty_topic_appends_all_new_quotes(
    spark, awkward_dir, tmp_path
):
    quotes = Dataset(spark, awkward_dir).table("feed_quotes")
    feeder = TopicFeeder(tmp_path / "ticks")
    feeder.send(*[tick(second) for second in range(100)])
    other_quotes = quotes.withColumn("volume", when(col("volume").isNotNull(), 7))
    reports = [
        publish_quotes(df, feeder.topic) for df in (quotes, quotes, other_quotes)
    ]
    published_count = reports[0].published
    messages = feeder.topic.read(spark)
    assert [report.stored for report in reports] == [
        published_count,
        0,
        published_count,
    ]
    assert (
        messages.count()
        == messages.select("msg_offset").distinct().count()
        == 100 + 2 * published_count
    )


def test_publish_skips_reading_batches_outside_its_id_range(
    spark, awkward_dir, tmp_path
):
    quotes = Dataset(spark, awkward_dir).table("feed_quotes")
    topic = FolderTopic(str(tmp_path))
    publish_quotes(quotes.filter("quote_id < 300"), topic)
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"deliberately unreadable")
    assert publish_quotes(quotes.filter("quote_id >= 300"), topic).stored > 0


def test_redelivery_does_not_change_committed_offset_or_duplicates(spark, tmp_path):
    feeder = TopicFeeder(tmp_path / "topic")
    output = f"{tmp_path}/out"
    feeder.send(*[tick(second) for second in range(9)], tick(0))
    for _ in range(2):
        feeder.deliver([make_message(9, tick(0)), make_message(3, tick(3))])
        feeder.deliver([make_message(2, tick(2))])
        assert (
            consume_events(
                spark, feeder.topic, output, StreamRun(f"{tmp_path}/checkpoint")
            ).count()
            == 9
        )
        assert collect_values(
            read_table(spark, f"{output}/offsets"), "next_offset"
        ) == [10]
        assert collect_values(
            read_table(spark, f"{output}/duplicates"), "msg_offset"
        ) == [9]


def test_kafka_starting_offsets_default_to_earliest_for_unspecified_partitions():
    options = open_topic("kafka://one:9092/ticks").read_options(
        {0: 2**33, 2: 0, 9: 5}, partitions=range(3)
    )
    assert json.loads(options["startingOffsets"]) == {
        "ticks": {"0": 2**33, "1": -2, "2": 0}
    }


def test_consumer_group_stream_starts_at_stored_offsets(spark, tmp_path):
    feeder = TopicFeeder(tmp_path / "topic")
    offsets_table = VersionedTable(spark, f"{tmp_path}/starts")
    feeder.deliver(
        make_message(offset, None, partition)
        for partition in range(4)
        for offset in (5, 6, 8)
    )
    commits = [
        dict(zip(COMMIT_SCHEMA.names, (commit_id, "g", partition, offset, at(0))))
        for commit_id, (partition, offset) in enumerate(
            [(0, 9), (0, 7), (1, 9), (2, 4)]
        )
    ]
    assert collect_rows(
        store_start_offsets(
            make_df(spark, commits, COMMIT_SCHEMA),
            feeder.topic.read(spark),
            offsets_table,
        )
    ) == [
        ("g", 0, 7, "committed", 2, 1),
        ("g", 1, 9, "committed", 3, 0),
        ("g", 2, 5, "out_of_range", 0, 0),
        ("g", 3, 5, "no_commit", 0, 0),
    ]
    assert collect_rows(offsets_table.read()) == [
        ("g", '{"ticks":{"0":7,"1":9,"2":5,"3":5}}')
    ]
    result = StreamRun(f"{tmp_path}/checkpoint").append(
        read_stream_for_group(feeder.topic, offsets_table, "g"), f"{tmp_path}/out"
    )
    assert collect_values(result, "msg_partition") == [0, 2, 2, 2, 3, 3, 3]


def test_replay_publishes_repairable_messages_once_and_dead_letters_the_rest(
    spark, tmp_path, crash
):
    capitalised_keys_tick = {
        name.capitalize(): value
        for name, value in tick(1.5, "1e2", volume="7", symbol=7).items()
    }
    repairable = [
        capitalised_keys_tick,
        tick(2, timestamp=1_741_100_402),
        tick(3, timestamp="04/03/2025 15:00:03"),
    ]
    invalid_date_tick = tick(6, timestamp="30/02/2025 00:00:00")
    unrepairable = [
        tick(4, " 1.5"),
        tick(5, "NaN"),
        invalid_date_tick,
        tick(7, None, Price=1),
        b"\xff",
    ]
    messages = make_messages_df(spark, *repairable, *unrepairable, tick(8))
    topic = FolderTopic(f"{tmp_path}/ticks")
    tables = AppendTable(spark, f"{tmp_path}/replayed"), AppendTable(
        spark, f"{tmp_path}/hopeless"
    )
    with crash(after="/ticks/"):
        replay_dead_letters(messages, topic, *tables)
    replayed = replay_dead_letters(messages, topic, *tables)

    assert collect_rows(
        replayed, "symbol", "price", "volume", "event_time", "repairs"
    ) == [
        ("7", 100, 7, at(1.5), "names,price,volume"),
        ("AAA", 100, 100, at(2), "timestamp"),
        ("AAA", 100, 100, at(3), "timestamp"),
    ]
    assert collect_values(topic.read(spark), "msg_key") == [b"7", b"AAA", b"AAA"]
    assert dead_letters(topic.read(spark)).isEmpty()
    assert collect_values(tables[1].read(), "msg_offset") == [3, 4, 5, 6, 7]
