"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wickwork.session import is_local, session_settings
from wickwork.sources.files import Location, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

# Without this, shuffle files stay on disk until the JVM garbage-collects the plans that produced them.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    scratch_dir = _new_scratch_location(spark, purpose)
    scratch_dir.create_temporary_folder()
    return scratch_dir.path


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage of a reused DataFrame and gives the optimizer actual size statistics.
    """
    return _write_and_reload(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows", partition_by
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames, for jobs with many large intermediate results.

    Each step's shuffle files are deleted once its output is written. The outputs are deleted when the context exits.
    """
    scratch_dir = _new_scratch_location(spark, purpose)
    with scratch_dir.temporary_folder(), session_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: _write_and_reload(rows, (scratch_dir / uuid4().hex).path)


class ScratchTableStore(ExitStack):
    """Like `workspace`, but tables can be deleted individually, in any order, before the context exits."""

    def __init__(self, purpose: str):
        super().__init__()
        self._purpose = purpose
        self._lifetimes: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in its own scratch directory."""
        scratch_dir = _new_scratch_location(rows.sparkSession, self._purpose)
        stack = self.enter_context(ExitStack())
        stack.enter_context(scratch_dir.temporary_folder())
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = _write_and_reload(rows, (scratch_dir / "rows").path)
        self._lifetimes[materialized_df] = stack
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `store`."""
        self._lifetimes.pop(materialized_df).close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    return Location(spark, f"{shared_folder(spark)}/wickwork-{purpose}-{uuid4().hex}")


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
