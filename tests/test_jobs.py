"""Tests for batch job output, idempotency and crash recovery."""

import json
import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, format_string, input_file_name, lit

from tests.builders import (
    DAY,
    at,
    make_bronze_df,
    make_bronze_row,
    make_df,
    read_output_lines,
    make_messages_df,
    symbols,
    tick,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from wickwork.jobs import bronze, event_counts, exports, gold, silver
from wickwork.jobs.history import EventHistory, id_shard
from wickwork.operators.drift import SchemaDrift, detect_schema_drift
from wickwork.operators.incidents import find_unlisted_symbols
from wickwork.operators.ticks import usable_ticks
from wickwork.plans import ingestion, layers
from wickwork.schemas import BRONZE_COLUMNS, LOG_ORDER
from wickwork.sources import tables
from wickwork.sources.dataset import Dataset
from wickwork.sources.tables import AppendTable, VersionedTable, read_table

PARSED_COLUMNS = (
    "symbol, price, volume, source_timestamp, event_id, msg_partition, msg_offset, true"
)
HAS_INGESTION_TIME = {"ingestion_timestamp": "ingestion_timestamp IS NOT NULL"}


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def mask_ingestion_time(df):
    return df.selectExpr(*[HAS_INGESTION_TIME.get(name, name) for name in df.columns])


def filter_ingested_until(df, seconds: int):
    return df.filter(col("ingestion_timestamp") <= f"{at(seconds).isoformat()}Z")


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_bronze_ingest_preserves_every_message(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bronze_df = ingestion.bronze_ingest(spark, data_dir)
    assert tuple(bronze_df.columns) == BRONZE_COLUMNS
    assert_rows_equal(
        mask_ingestion_time(bronze_df),
        fetch_sql_rows(f"SELECT {PARSED_COLUMNS} FROM messages", data_dir),
    )


def test_catch_up_appends_only_missing_offsets(spark, awkward_dir):
    ingested_sql = "SELECT kafka_partition AS msg_partition, kafka_offset AS msg_offset FROM bronze"
    missing_sql = f"SELECT {PARSED_COLUMNS} FROM unique_messages ANTI JOIN ({ingested_sql}) USING (msg_partition, msg_offset)"
    assert_rows_equal(
        mask_ingestion_time(ingestion.bronze_catch_up(spark, awkward_dir)),
        fetch_sql_rows(missing_sql, awkward_dir),
    )


def test_catch_up_is_idempotent(spark, tmp_path, crash):
    table = AppendTable(spark, str(tmp_path))
    messages_df = make_messages_df(spark, tick(0), tick(1), None)
    table.append(make_bronze_df(spark, tick(0)))
    with crash(before="load="):
        bronze.catch_up(messages_df, table)
    assert [bronze.catch_up(messages_df, table).count() for _ in range(2)] == [2, 0]
    assert collect_values(table.read(), "kafka_offset") == [0, 1, 2]


def test_backfill_is_idempotent_and_quarantines_invalid_rows(spark, data, tmp_path):
    backfill_df = data.table("drifted_ticks")
    expected_drift = SchemaDrift(
        ["kafka_partition", "kafka_offset"],
        ["loader_note"],
        {"price": "string", "volume": "double"},
    )
    assert detect_schema_drift(backfill_df.schema) == expected_drift

    bronze_table = AppendTable(
        spark, f"{tmp_path}/bronze", base=data.path("bronze_ticks")
    )
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine")
    first_count, rerun_count = (
        bronze.merge_backfill(backfill_df, bronze_table, quarantine).count()
        for _ in range(2)
    )
    assert first_count > 0 and rerun_count == 0
    assert bronze_table.read().count() == data.bronze.count() + first_count
    invalid_price_df = quarantine.read().filter("reasons = 'price_not_decimal'")
    assert {"1,5", "$4", "1e3", ".5", "", None} <= set(
        collect_values(invalid_price_df, "price")
    )


def test_compaction_reports_stats_per_event_date(spark, sample_dir):
    sql = """
        SELECT trade_date, count(*), count(DISTINCT symbol), coalesce(sum(volume), 0),
               min(event_time), max(event_time), 1
        FROM bronze GROUP BY trade_date
    """
    assert_rows_equal(
        ingestion.bronze_compaction(spark, sample_dir), fetch_sql_rows(sql, sample_dir)
    )


def test_compaction_splits_identical_rows_evenly_across_files(spark, tmp_path):
    row = make_bronze_df(spark, tick(0)).first().asDict()
    duplicates_df = spark.range(0, 4_000, 1, 8).select(
        *[lit(value).alias(name) for name, value in row.items()]
    )
    bronze.compact(duplicates_df, str(tmp_path), rows_per_file=(1_000, 1_000))
    rows_per_file_df = (
        read_table(spark, str(tmp_path)).groupBy(input_file_name()).count()
    )
    assert collect_values(rows_per_file_df, "count") == [1_000] * 4


def test_compaction_does_not_publish_incomplete_output(
    spark, data, tmp_path, monkeypatch
):
    for _ in range(2):
        bronze.compact(data.bronze, str(tmp_path))
    original_write = tables.write_parquet
    monkeypatch.setattr(
        tables, "write_parquet", lambda df, *args: original_write(df.limit(5), *args)
    )
    with pytest.raises(RuntimeError, match="not published"):
        bronze.compact(data.bronze, str(tmp_path))
    assert_rows_equal(
        read_table(spark, str(tmp_path)).drop("event_date"), collect_rows(data.bronze)
    )


def test_silver_row_counts_reconcile_with_bronze(spark, tmp_path):
    duplicate_ticks = [tick(0, 0.5), tick(0, 101.0), tick(0, 102.0)]
    bronze_df = make_bronze_df(
        spark, *duplicate_ticks, tick(1, timestamp="soon"), tick(2, symbol="X")
    )
    for _ in range(2):
        result = silver.build_silver(bronze_df, symbols(spark, "AAA"), str(tmp_path))
    assert (result.kept, result.rejected, result.duplicates) == (2, 2, 1)
    assert collect_rows(result.ticks, "event_time", "time_estimated", "price") == [
        (at(0), False, 101),
        (at(600), True, 100),
    ]


def test_merge_recovers_from_crash_between_shards(spark, tmp_path, crash):
    history = EventHistory(spark, str(tmp_path))
    symbols_df = symbols(spark, "AAA")
    silver.initialize_history(make_bronze_df(spark, tick(0)), symbols_df, history)
    messages_df = make_messages_df(
        spark, tick(0, 999.0), tick(1, 101.0), tick(DAY, 102.0), tick(DAY, 999.0)
    )

    with crash(before="id_shard=", skip=1):
        silver.merge_messages(messages_df, symbols_df, history)
    assert collect_values(history.read(), "price") == [100, 101]
    for _ in range(2):
        merged_df = silver.merge_messages(messages_df, symbols_df, history)
    assert collect_rows(merged_df, "price", "origin") == [
        (100, "bronze"),
        (101, "topic"),
        (102, "topic"),
    ]


def test_initial_load_recovers_from_crash_and_includes_new_bronze_rows(
    spark, tmp_path, crash
):
    history = EventHistory(spark, str(tmp_path))
    symbols_df = symbols(spark, "AAA")
    with crash(after="id_shard="):
        silver.initialize_history(
            make_bronze_df(spark, tick(0), tick(DAY)), symbols_df, history
        )
    silver.initialize_history(
        make_bronze_df(spark, tick(0), tick(DAY), tick(1)), symbols_df, history
    )
    assert collect_values(history.read(), "kafka_offset") == [0, 1, 2]


def test_gold_rebuild_overwrites_only_requested_partition(spark, tmp_path):
    def make_daily_ticks(*prices: float):
        return usable_ticks(
            make_bronze_df(
                spark, *[tick(day * DAY, price) for day, price in enumerate(prices)]
            )
        )

    gold.build_daily_candles(make_daily_ticks(1.0, 2.0, 3.0), str(tmp_path))
    rebuilt_df = gold.build_daily_candles(
        make_daily_ticks(10.0, 20.0, 30.0), str(tmp_path), [date(2025, 3, 6)]
    )
    assert collect_rows(rebuilt_df, "close", "prev_close") == [
        (1, None),
        (2, 1),
        (30, 2),
    ]


def test_incremental_minute_candle_load_is_idempotent(
    data, awkward_dir, tmp_path, crash
):
    gold.load_minute_candles(filter_ingested_until(data.bronze, 120), str(tmp_path))
    with crash(before="version=", skip=1):
        gold.load_minute_candles(data.bronze, str(tmp_path))
    for _ in range(2):
        candles_df = gold.load_minute_candles(data.bronze, str(tmp_path))
    assert_matches_sql(candles_df, layers.gold_candle_upsert, awkward_dir)


def test_incremental_event_sketches_match_full_load(spark, data, tmp_path):
    initial_df = filter_ingested_until(data.bronze, 120)
    incremental_table = VersionedTable(spark, f"{tmp_path}/stepwise")
    event_counts.update_event_sketches(initial_df, incremental_table)
    event_counts.update_event_sketches(
        data.bronze.exceptAll(initial_df), incremental_table
    )
    rerun_df = event_counts.update_event_sketches(data.bronze, incremental_table)
    full_load_df = event_counts.update_event_sketches(
        data.bronze, VersionedTable(spark, f"{tmp_path}/at-once")
    )
    assert collect_rows(event_counts.distinct_event_counts(rerun_df)) == collect_rows(
        event_counts.distinct_event_counts(full_load_df)
    )


def test_export_writes_json_lines_and_rejects_existing_directory(spark, tmp_path):
    bronze_df = make_bronze_df(spark, tick(5, 100.0), tick(1, 104.5))
    records_df = exports.export_candle_records(bronze_df, f"{tmp_path}/records")
    assert read_output_lines(tmp_path) == collect_values(records_df, "record_json")
    assert json.loads(read_output_lines(tmp_path)[0])["close"] == 104.5
    with pytest.raises(FileExistsError):
        exports.export_candle_records(bronze_df, f"{tmp_path}/records")


def test_dead_letters_are_stored_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    exports.store_dead_letters(make_messages_df(spark, b"\xff", tick(0)), table)
    stored_df = exports.store_dead_letters(
        make_messages_df(spark, b"\xff", tick(0), b""), table
    )
    assert collect_rows(stored_df, "msg_offset", "msg_value", "reason") == [
        (0, b"\xff", "not_object"),
        (2, b"", "empty"),
    ]


def test_logs_schema_and_drift_and_quarantines_rejects_per_backfill(
    spark, data, tmp_path, caplog
):
    bronze_table = AppendTable(
        spark, f"{tmp_path}/bronze", base=data.path("bronze_ticks")
    )
    quarantine = AppendTable(spark, f"{tmp_path}/rejected")
    malformed_df = data.table("drifted_ticks").filter("price = '$4'")
    with caplog.at_level(logging.INFO, "wickwork"):
        bronze.inspect(data.bronze)
        for backfill_df in (
            malformed_df,
            malformed_df.withColumn("price", lit("n/a")),
            malformed_df,
        ):
            bronze.merge_backfill(backfill_df, bronze_table, quarantine)
    assert dict(
        collect_rows(quarantine.read().groupBy("price").count())
    ) == dict.fromkeys(["$4", "n/a"], malformed_df.count())

    schema_lines = caplog.records[0].getMessage().splitlines()[1:]
    assert all(
        name in line and dtype in line
        for (name, dtype), line in zip(data.bronze.dtypes, schema_lines, strict=True)
    )
    drift_message = "missing ['kafka_partition', 'kafka_offset'], extra ['loader_note'], retyped {'price': 'string', 'volume'"
    assert drift_message in caplog.text


def test_backdated_backfill_updates_candles_and_sketches(spark, tmp_path):
    def run_jobs(rows: list[dict], subdir: str) -> list:
        candles_df = gold.load_minute_candles(
            make_df(spark, rows), f"{tmp_path}/{subdir}/candles"
        )
        table = VersionedTable(spark, f"{tmp_path}/{subdir}/sketches")
        sketches_df = event_counts.update_event_sketches(make_df(spark, rows), table)
        return [
            collect_rows(candles_df),
            collect_rows(event_counts.distinct_event_counts(sketches_df)),
        ]

    def make_row(event_second: int, ingestion_second: int) -> dict:
        return make_bronze_row(
            event_second,
            tick(event_second, 100.0 + event_second),
            ingested=ingestion_second,
        )

    initial_rows = [make_row(5, 10), make_row(6, 2 * DAY), make_row(2 * DAY, 2 * DAY)]
    new_rows = [
        make_row(1, 5),
        make_row(2, DAY),
        make_row(-DAY, -DAY),
        make_row(7, 2 * DAY),
        make_row(8, 2 * DAY + 1),
    ]
    run_jobs(initial_rows, "stepwise")
    assert run_jobs(initial_rows + new_rows, "stepwise") == run_jobs(
        initial_rows + new_rows, "at-once"
    )


def test_history_compaction_limits_directories_scanned(spark, tmp_path, crash):
    history = EventHistory(spark, str(tmp_path), parts_per_merge=3)

    def insert_batch(batch_id: int):
        return history.insert(
            make_bronze_df(spark, tick(batch_id), tick(batch_id // 2)),
            LOG_ORDER,
            f"load-{batch_id}",
        )

    for batch_id in range(10):
        if batch_id == 2:
            with crash(before="_merged"):
                insert_batch(batch_id)
        assert collect_values(insert_batch(batch_id), "event_id") == [
            tick(batch_id)["event_id"]
        ]
    (shard,) = (folder.name.partition("=")[2] for folder in tmp_path.glob("id_shard=*"))
    assert (
        len(EventHistory(spark, str(tmp_path), parts_per_merge=3).folders(shard)) == 2
    )
    assert history.read().count() == read_table(spark, str(tmp_path)).count() == 10


def test_ids_without_timestamp_are_distributed_across_shards(spark):
    ids_df = spark.range(100).select(format_string("odd %d id", "id").alias("event_id"))
    assert collect_values(ids_df.select(id_shard()).distinct(), "id_shard") == [
        -4,
        -3,
        -2,
        -1,
    ]


def test_gold_refresh_rewrites_only_changed_partitions(spark, tmp_path, crash):
    history = EventHistory(spark, f"{tmp_path}/silver")
    symbols_df = symbols(spark, "AAA")
    gold_path = f"{tmp_path}/gold"
    silver.initialize_history(
        make_bronze_df(spark, *[tick(day * DAY, 1.0 + day) for day in range(3)]),
        symbols_df,
        history,
    )
    gold.refresh_daily_candles(history, gold_path)
    silver.merge_messages(make_messages_df(spark, tick(1, 9.0)), symbols_df, history)
    with crash(before="/gold/"):
        gold.refresh_daily_candles(history, gold_path)
    for _ in range(2):
        refreshed_df = gold.refresh_daily_candles(history, gold_path)

    assert collect_rows(refreshed_df, "close", "prev_close") == [
        (2, 9),
        (3, 2),
        (9, None),
    ]
    assert sorted(
        folder.name[-2:] for folder in tmp_path.glob("gold/version=*[2-9]/trade_date=*")
    ) == ["04", "05"]
    rebuilt_df = gold.build_daily_candles(
        read_table(spark, f"{tmp_path}/silver"), f"{tmp_path}/rebuilt"
    )
    assert collect_rows(rebuilt_df) == collect_rows(refreshed_df)


def test_unlisted_symbol_matching_ignores_whitespace_padding(spark):
    bronze_df = make_bronze_df(
        spark,
        *[tick(0, symbol=symbol) for symbol in ("AAA\t", "\u3000ＡＡＡ", "\xa0aaa\n")],
    )
    assert (
        collect_values(
            find_unlisted_symbols(bronze_df, symbols(spark, "AAA")), "listed_symbol"
        )
        == ["AAA"] * 3
    )
