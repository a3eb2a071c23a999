"""Access to the standard input tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wickwork.schemas import BRONZE_SCHEMA
from wickwork.sources.symbols import read_symbols
from wickwork.sources.tables import read_table
from wickwork.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Lazily loaded input tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its stored schema."""
        return read_table(self.spark, self.path(name))

    @property
    def topic(self) -> FolderTopic:
        """The tick topic."""
        return FolderTopic(self.path("tick_messages"))

    @cached_property
    def messages(self) -> DataFrame:
        """The messages retained in the tick topic."""
        return self.topic.read(self.spark)

    @cached_property
    def bronze(self) -> DataFrame:
        """The bronze table, read with `BRONZE_SCHEMA`."""
        return read_table(self.spark, self.path("bronze_ticks"), BRONZE_SCHEMA)

    @cached_property
    def listed(self) -> DataFrame:
        """The allowed symbols, one per row."""
        return read_symbols(self.spark, self.path("listed_symbols"))
