"""Parquet tables with atomic writes, so that a job can fail at any point and be safely rerun.

`mode("append")` duplicates rows on retry, and `mode("overwrite")` deletes a table before its replacement
is written. Instead, each write goes to a hidden staging directory that is renamed into place. Like streaming
checkpoints, this requires a file system with atomic renames and a single writer per table.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork.functions.times import utc_date
from wickwork.sources.files import (
    Location,
    create_empty_df,
    read_parquet_dirs,
    write_parquet,
)
from wickwork.sources.logs import PartitionedLog
from wickwork.sources.scratch import cached, materialize

_VERSION_FILE = "_version.json"
_BASE_LINK = "_base"
# A marker is written every VERSIONS_PER_MARK versions, so the latest can be found without listing all versions.
_MARKERS = "_marks"
VERSIONS_PER_MARK = 64


class AppendTable:
    """An append-only table with one directory per load: `<path>/load=<id>/`.

    With `base`, it starts as a shallow clone of that table, sharing its files without modifying them. The base
    reference is persisted, so the clone can be reopened by path alone.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self._folder = Location(spark, path)
        if self._folder.last_name("{_delta_log,_spark_metadata,version=*}"):
            raise ValueError(
                f"{path} is another kind of table, whose readers would not see appended rows"
            )
        if base is not None:
            base_path = Location(spark, base).full_path()
            (self._folder / _BASE_LINK).create_once(
                lambda staging: (staging / "path").write_text(base_path)
            )
        self.base = get_base_table(self._folder)

    def exists(self) -> bool:
        return self.base is not None or self._has_files()

    def append(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Append rows as one load, unless that load ID already exists. Return the load's stored rows."""
        target = self._folder / f"load={load or uuid4().hex}"
        target.create_once(lambda staging: write_parquet(rows, staging.path))
        return self.spark.read.schema(rows.schema).parquet(target.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. Raise FileNotFoundError if the table is missing and no `schema` is given."""
        if schema is None and not self.exists():
            raise FileNotFoundError(f"no table at {self._folder.path}")
        if self.base is None:
            return self._own_rows(schema)
        base_df = read_table(self.spark, self.base, schema)
        return base_df.unionByName(self._own_rows(base_df.schema))

    def _own_rows(self, schema: StructType | None) -> DataFrame:
        if not self._has_files():
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            self._folder.path, "parquet", schema, recursiveFileLookup=True
        )

    def _has_files(self) -> bool:
        return self._folder.last_name("[^_.]*") is not None


class BronzeTable(AppendTable):
    """An append-only table of ingested rows: `<path>/ingestion_date=<date>/part=<number>/`.

    Read without a schema it has the column `ingestion_date`, and a filter on that opens no file of another date.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        super().__init__(spark, path, base)
        self.log = PartitionedLog(spark, path, "ingestion_date")

    def is_all_dated(self) -> bool:
        """Return whether all rows are in the date-partitioned log, with no base table or legacy files."""
        return self.base is None and all(
            name.startswith("ingestion_date=") for name in self._folder.names("[^_.]*")
        )

    def append(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Append a load one date partition at a time and return its stored rows. Retries only add missing dates."""
        rows = rows.drop("ingestion_date")
        dated_df = rows.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
        parts = self.log.append(dated_df, load or uuid4().hex, once=load is not None)
        return read_parquet_dirs(
            self.spark, list(parts.values()), rows.schema, recursiveFileLookup=True
        )

    def _own_rows(self, schema: StructType | None) -> DataFrame:
        if schema is None and self.is_all_dated():
            return self.spark.read.parquet(self._folder.path).drop("part")
        return super()._own_rows(schema)


class DeltaTable:
    """A Delta table with the `AppendTable` interface. Requires the Delta package on the classpath."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, path

    def exists(self) -> bool:
        return is_delta(self.spark, self._path)

    def append(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Append rows in one transaction, unless that load ID was already committed, and return them."""
        # Materialize first: rows derived from this table could change if recomputed after the write.
        rows = materialize(rows, "load")
        rows.write.save(
            self._path,
            "delta",
            "append",
            **({"txnAppId": load, "txnVersion": 0} if load else {}),
        )
        return rows

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self._path, "delta").select(
            schema.names if schema else "*"
        )


class _Version(NamedTuple):
    number: int
    schema: dict
    partition_by: str | None
    folders: list[str]
    load: str | None


class VersionedTable:
    """A table overwritten in full or by partition: `<path>/version=<number>/[<column>=<value>/]`.

    Each version stores only the partitions it changed and references the unchanged ones in earlier versions.
    Nothing is deleted, so reads are safe during a write. The partition column must be a non-null date or
    integer.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Location(spark, path)
        self._current = _Version(0, {}, partition_by, [], None)
        if latest_version := self._latest_name():
            self._open(latest_version)

    @property
    def last_load(self) -> str | None:
        """The ID of the most recently applied load."""
        return self._current.load

    def exists(self) -> bool:
        return self._current.number > 0

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally limited to `partitions`. Raise if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self._folder.path}")
        schema = StructType.fromJson(self._current.schema)
        paths = [
            f"{self._folder.path}/{folder}" for folder in self._folders_of(partitions)
        ]
        return read_parquet_dirs(
            self.spark, paths, schema, basePath=self._folder.path
        ).select(*schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        load: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the whole table if `partitions` is None.

        `check` validates the staged rows before the commit and can abort it by raising.
        `gather` is passed through to `write_parquet`.
        """
        number = self._current.number + 1
        partition_by = self._current.partition_by
        name = _version_name(number)
        retained = sorted(
            set(self._current.folders) - set(self._folders_of(partitions))
        )

        def write_version(staging: Location) -> None:
            write_parquet(rows, staging.path, partition_by, gather)
            if check:
                check(self.spark.read.schema(rows.schema).parquet(staging.path))
            added = (
                [f"{name}/{partition_dir}" for partition_dir in staging.names("*=*")]
                if partition_by
                else [name]
            )
            version = _Version(
                number,
                rows.schema.jsonValue(),
                partition_by,
                retained + added,
                load or self.last_load,
            )
            (staging / _VERSION_FILE).write_text(json.dumps(version._asdict()))

        if (self._folder / name).exists():
            raise FileExistsError(f"{self._folder.path} was changed by another job")
        if number % VERSIONS_PER_MARK == 0:
            (self._folder / f"{_MARKERS}/{number // VERSIONS_PER_MARK}").create_once(
                lambda staging: staging.write_text("")
            )
        (self._folder / name).create_once(write_version)
        self._open(name)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: str,
        partitions: Sequence | None = None,
    ) -> None:
        """Upsert a load into the affected partitions, skipping it if it was the last load applied.

        `updates_df` must have one row per key. `merge_fn` receives the union of the existing rows and the updates,
        and reduces it to one row per key. Pass `partitions` if known to avoid an extra scan.
        """
        if load == self.last_load:
            return
        partition_col = self._current.partition_by
        if not self.exists():
            self.replace(updates_df, load=load)
        elif partition_col is None or partitions is not None:
            self.replace(
                merge_fn(self.read(partitions).unionByName(updates_df)),
                partitions,
                load,
            )
        else:
            with cached(updates_df):
                partition_values = [
                    row[partition_col]
                    for row in updates_df.select(partition_col).distinct().collect()
                ]
                self.upsert(updates_df, merge_fn, load, partition_values)

    def obsolete_folders(self) -> list[str]:
        """Return old version directories that the current version no longer references, for retention cleanup."""
        referenced = {folder.partition("/")[0] for folder in self._current.folders}
        old_versions = [
            name
            for name in self._folder.names("version=*")
            if name < _version_name(self._current.number)
        ]
        return [
            f"{self._folder.path}/{name}"
            for name in old_versions
            if name not in referenced
        ]

    def _latest_name(self) -> str | None:
        last_marker = (self._folder / _MARKERS).last_number("")
        if not last_marker:
            return self._folder.last_name("version=*")
        candidates = map(
            _version_name, range((last_marker + 1) * VERSIONS_PER_MARK - 1, 0, -1)
        )
        return next(
            (name for name in candidates if (self._folder / name).exists()), None
        )

    def _open(self, name: str) -> None:
        self._current = _Version(
            **json.loads((self._folder / f"{name}/{_VERSION_FILE}").read_text())
        )

    def _folders_of(self, partitions: Iterable | None) -> list[str]:
        if partitions is None:
            return self._current.folders
        suffixes = tuple(
            f"/{self._current.partition_by}={value}" for value in partitions
        )
        return [folder for folder in self._current.folders if folder.endswith(suffixes)]


def _version_name(number: int) -> str:
    return f"version={number:012d}"


def get_base_table(table: Location) -> str | None:
    """Return the path of the table that an `AppendTable` was shallow-cloned from, if any."""
    link_file = table / f"{_BASE_LINK}/path"
    return link_file.read_text() if table.is_folder() and link_file.exists() else None


def is_delta(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a Delta table. Reading one requires the Delta package on the classpath."""
    return Location(spark, f"{path}/_delta_log").exists()


def open_bronze(spark: SparkSession, path: str) -> BronzeTable | DeltaTable:
    """Open a bronze table for appending, detecting whether it is stored as Delta or Parquet."""
    return (
        DeltaTable(spark, path) if is_delta(spark, path) else BronzeTable(spark, path)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one of this module's table formats, a Delta table or plain Parquet. Raise if the table does not exist.

    Pass `schema` to skip Parquet schema inference.
    """
    table_dir = Location(spark, path)
    if table_dir.is_folder():
        if is_delta(spark, path):
            return spark.read.load(path, "delta")
        if (table_dir / _MARKERS).exists() or table_dir.last_name("version=*"):
            return VersionedTable(spark, path).read()
        if table_dir.last_name(f"{{load=*,{_BASE_LINK}}}"):
            return AppendTable(spark, path).read(schema)
        if table_dir.last_name("ingestion_date=*/part=1"):
            return BronzeTable(spark, path).read(schema)
    return spark.read.load(path, "parquet", schema)
