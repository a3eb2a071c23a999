"""A partitioned append-only log that supports finding new loads without listing older ones."""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.files import Location, write_parquet


class PartitionedLog:
    """Parquet directories at `<path>/<column>=<value>/part=<number>/`, numbered contiguously per partition.

    Each load appends one part to every partition it has rows for. Parts are committed atomically, one at a time.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._folder = Location(spark, path)
        self._column = column
        self._lengths: dict[str, int] = {}
        self._last_load: str | None = None

    def values(self) -> list[str]:
        """Return the partition values that have at least one part."""
        return [
            name.partition("=")[2] for name in self._folder.names(f"{self._column}=*")
        ]

    def partition(self, value: str) -> Location:
        return self._folder / f"{self._column}={value}"

    def part(self, value: str, number: int) -> str:
        return f"{self._folder.path}/{self._column}={value}/part={number}"

    def length(self, value: str) -> int:
        """Return the latest part number in a partition."""
        self._lengths[value] = self.partition(value).last_number(
            "part=", self._lengths.get(value, 0)
        )
        return self._lengths[value]

    def since(self, lengths: Mapping[str, int]) -> tuple[list[str], dict[str, int]]:
        """Return the paths of parts added after the given partition lengths, along with the current lengths."""
        current = {value: self.length(value) for value in self.values()}
        new_parts = [
            (value, index)
            for value in current
            for index in range(lengths.get(value, 0), current[value])
        ]
        return [self.part(value, index + 1) for value, index in new_parts], current

    def stored_parts(self, load: str, values: Iterable[str]) -> list[str]:
        """Return the paths of parts that previous attempts at a load committed to the given partitions.

        Only a job's first load or its most recently attempted load can be a retry, so a streaming job lists
        its partitions once rather than on every micro-batch.
        """
        if self._last_load not in (None, load):
            return []
        markers = [
            marker
            for value in values
            for marker in self.partition(value).find(f"part=*/_{load}")
        ]
        return [marker.rpartition("/")[0] for marker in markers]

    def append(self, rows: DataFrame, load: str, once: bool = True) -> dict[str, str]:
        """Append a load and return its part paths by partition. With `once`, skip partitions that already have it."""
        staging = self._folder / f"_drafts/{uuid4().hex}"
        with staging.temporary_folder():
            write_parquet(rows, (staging / "rows").path, self._column)
            staged = {
                name.partition("=")[2]: staging / f"rows/{name}"
                for name in staging.names(f"rows/{self._column}=*")
            }
            parts = {
                value: part
                for value in staged
                if once
                for part in self.stored_parts(load, [value])
            }
            self._last_load = load
            for value in sorted(staged.keys() - parts):
                parts[value] = self.part(value, self.length(value) + 1)
                (staged[value] / f"_{load}").write_text("")
                staged[value].publish_as(Location(rows.sparkSession, parts[value]))
        return parts
