"""File and directory I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork.session import session_settings, shuffle_partitions

_MAX_WRITE_TASKS = 200


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        return [entry.getPath().toString() for entry in self._matches(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, sorted by path."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name without fetching the others from the JVM, or None if nothing matches."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def last_number(self, prefix: str, lower_bound: int = 0) -> int:
        """Return the highest number among the entries `<prefix>1`, `<prefix>2`, ..., or 0 if there are none.

        Uses exponential search to avoid listing the directory. Numbering must be contiguous, and `lower_bound`
        must be 0 or the number of an existing entry.
        """
        step, expanding = 1, True
        while step:
            if (self / f"{prefix}{lower_bound + step}").exists():
                lower_bound += step
            else:
                expanding = False
            step = step * 2 if expanding else step // 2
        return lower_bound

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_once(self, write_fn: Callable[[Location], None]) -> None:
        """Create this path atomically, unless it already exists.

        `write_fn` writes to a staging path that Spark readers ignore, which is then renamed into place.
        """
        if not self.exists():
            staging = Location(
                self.spark, f"{self._path.getParent().toString()}/_drafts/{uuid4().hex}"
            )
            write_fn(staging)
            staging.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename this staging path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not publish {target.path}")

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or ()


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, gather: bool = True
) -> None:
    """Write a new Parquet directory with timestamp statistics, enabling data skipping for time filters.

    Each task writes one file per partition value it holds. To avoid small files, large jobs first rebalance by
    the partition column, which adds a shuffle and splits skewed partitions. Pass `gather=False` to skip this
    when the data is already suitably partitioned.
    """
    if (
        partition_by
        and gather
        and shuffle_partitions(rows.sparkSession) > _MAX_WRITE_TASKS
    ):
        rows = rows.hint("rebalance", partition_by)
    with session_settings(
        rows.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        rows.write.parquet(path, partitionBy=partition_by)


def write_lines_if_absent(lines: DataFrame, path: str) -> None:
    """Write lines as text files, skipping the write if a previous attempt already created the directory."""
    Location(lines.sparkSession, path).create_once(
        lambda staging: lines.write.text(staging.path)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. `limit(0)` lets Spark avoid running tasks for it."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_dirs(
    spark: SparkSession, paths: list[str], schema: StructType | None, **options: object
) -> DataFrame:
    """Read zero or more Parquet directories. `schema` is required if `paths` is empty."""
    return (
        spark.read.load(paths, "parquet", schema, **options)
        if paths
        else create_empty_df(spark, schema)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file or all files under a directory, oldest first."""
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(path)
    if not source.is_folder():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
