"""Tests that stored tables stay consistent across crashes and retries."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import DAY, make_bronze_row, make_df, tick
from tests.comparison import collect_rows, collect_values
from wickwork.session import session_settings, get_startup_settings
from wickwork.sources import scratch, tables
from wickwork.sources.files import Location, write_parquet
from wickwork.sources.tables import (
    AppendTable,
    BronzeTable,
    DeltaTable,
    VersionedTable,
    open_bronze,
    read_table,
)


def counts(spark, **counts_by_day: int):
    return spark.createDataFrame(
        [(count, int(day[1:])) for day, count in counts_by_day.items()],
        "count long, day int",
    )


def add_up(parts):
    return parts.groupBy("day").agg(F.sum("count").alias("count"))


def test_append_is_atomic_and_idempotent(spark, tmp_path, crash):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), "first")
    with crash(before="load=second"):
        table.append(spark.range(2, 4), "second")
    assert collect_values(table.read(), "id") == [0, 1]

    table.append(spark.range(2, 4), "second")
    assert collect_values(table.append(spark.range(99), "second"), "id") == [2, 3]
    assert collect_rows(read_table(spark, str(tmp_path))) == [(0,), (1,), (2,), (3,)]
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_append_to_clone_does_not_modify_source(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/source")
    clone = AppendTable(spark, f"{tmp_path}/copy", base=f"{tmp_path}/source")
    clone.append(spark.range(2, 3))
    assert (
        collect_values(clone.read(), "id")
        == collect_values(read_table(spark, f"{tmp_path}/copy"), "id")
        == [0, 1, 2]
    )
    assert collect_values(read_table(spark, f"{tmp_path}/source"), "id") == [0, 1]


@pytest.mark.parametrize("marker", ["_delta_log", "_spark_metadata", "version=1"])
def test_append_table_rejects_other_table_formats(spark, tmp_path, marker):
    (tmp_path / marker).mkdir()
    with pytest.raises(ValueError, match="another kind"):
        AppendTable(spark, str(tmp_path))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, f"{tmp_path}/absent")
    for table_class in (AppendTable, VersionedTable):
        with pytest.raises(FileNotFoundError):
            table_class(spark, f"{tmp_path}/absent").read()


def test_interrupted_replace_preserves_previous_version(spark, tmp_path, crash):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with crash(before="version="):
        table.replace(spark.range(5, 6))
    assert collect_values(read_table(spark, str(tmp_path)), "id") == [0, 1]

    table.replace(spark.range(5, 6))
    assert collect_values(read_table(spark, str(tmp_path)), "id") == [5]
    assert collect_values(snapshot_df, "id") == [0, 1]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="day")
    table.upsert(counts(spark, d1=1, d11=1), add_up, "first")
    unaffected_files = table.read([11]).inputFiles()
    table.upsert(counts(spark, d1=10, d2=10), add_up, "second")

    reopened_table = VersionedTable(spark, str(tmp_path))
    reopened_table.upsert(counts(spark, d1=10, d2=10), add_up, "second")
    assert collect_rows(reopened_table.read(), "day", "count") == [
        (1, 11),
        (2, 10),
        (11, 1),
    ]
    assert reopened_table.read([11]).inputFiles() == unaffected_files
    assert reopened_table.obsolete_folders() == []

    reopened_table.replace(counts(spark), partitions=[11])
    assert collect_values(reopened_table.read(), "day") == [1, 2]
    assert reopened_table.obsolete_folders() == [f"{tmp_path}/version=000000000001"]


def test_versioned_table_opens_without_listing_versions(
    spark, tmp_path, monkeypatch, crash
):
    monkeypatch.setattr(tables, "VERSIONS_PER_MARK", 2)
    table = VersionedTable(spark, str(tmp_path))
    for row_count in range(1, 4):
        table.replace(spark.range(row_count))
    with crash(before="version="):
        table.replace(spark.range(4))
    monkeypatch.setattr(Location, "_matches", None)
    assert read_table(spark, str(tmp_path)).count() == 3


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


@pytest.mark.parametrize("adaptive, files", [("true", 3), ("false", 12)])
def test_large_write_rebalances_partitions_only_with_aqe(
    spark, tmp_path, adaptive, files
):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1000",
            "spark.sql.adaptive.enabled": adaptive,
        },
    ):
        write_parquet(
            spark.range(0, 100, 1, 4).withColumn("day", col("id") % 3),
            f"{tmp_path}/days",
            "day",
        )
    assert len(list(tmp_path.rglob("*.parquet"))) == files


def test_materialize_writes_to_shared_directory(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in scratch.materialize(spark.range(3), "test").inputFiles()
    )


def test_shared_directory_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.shared_folder(spark)


def test_workspace_is_deleted_on_context_exit(spark):
    with scratch.workspace(spark, "steps") as materialize:
        assert materialize(spark.range(3)).count() == 3
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("wickwork-steps-*")
    )


def test_scratch_store_discards_only_its_own_tables_and_cleans_up_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.ScratchTableStore("shelved") as scratch_store:
        first_df = scratch_store.store(spark.range(2))
        second_df = scratch_store.store(spark.range(3))
        scratch_store.discard(first_df)
        with pytest.raises(KeyError):
            scratch_store.discard(spark.read.parquet(*second_df.inputFiles()))
        assert (
            len(list(shared_dir.glob("wickwork-shelved-*"))) == 1
            and second_df.count() == 3
        )
    assert not list(shared_dir.glob("wickwork-shelved-*"))


def test_bronze_append_is_idempotent_and_date_filter_prunes_partitions(
    spark, tmp_path, crash, capsys
):
    input_df = make_df(
        spark, [make_bronze_row(day, tick(0), ingested=day * DAY) for day in range(3)]
    )
    with crash(after="ingestion_date="):
        BronzeTable(spark, str(tmp_path)).append(input_df, "first")
    BronzeTable(spark, str(tmp_path)).append(input_df.limit(0))
    assert collect_values(
        BronzeTable(spark, str(tmp_path)).append(input_df, "first"), "kafka_offset"
    ) == [0, 1, 2]

    stored_df = read_table(spark, str(tmp_path))
    assert (
        stored_df.columns == [*input_df.columns, "ingestion_date"]
        and stored_df.count() == 3
    )
    stored_df.filter("ingestion_date = '2025-03-05'").explain("formatted")
    assert "PartitionFilters: [isnotnull(ingestion_date" in capsys.readouterr().out


def test_delta_bronze_is_detected_and_session_settings_enable_delta(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    assert isinstance(open_bronze(spark, str(tmp_path)), DeltaTable)
    assert get_startup_settings(
        delta=True
    ).items() - get_startup_settings().items() == {
        ("spark.sql.extensions", "io.delta.sql.DeltaSparkSessionExtension"),
        (
            "spark.sql.catalog.spark_catalog",
            "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        ),
    }
