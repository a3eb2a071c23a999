"""A sharded event table that deduplicates by event ID without a full table scan."""

import json
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from wickwork.functions.prices import integer_divide
from wickwork.functions.times import DAY, MICROS_PER_SECOND
from wickwork.operators.joins import prefilter_by_keys
from wickwork.operators.ordering import first_per_key
from wickwork.sources.files import Location, read_parquet_dirs, write_parquet
from wickwork.sources.logs import PartitionedLog

PARTS_PER_MERGE = 16

_DAY_SHARDS = 1_024
_HASH_SHARDS = 4


def _id_micros() -> Column:
    return substring_index("event_id", "-", -1).try_cast("long")


def id_place() -> Column:
    """Return an event's sort key: the ID's epoch-microsecond suffix, or the ID's hash if it has no such suffix."""
    return coalesce(_id_micros(), xxhash64("event_id")).alias("id_place")


def id_shard() -> Column:
    """Return an event's shard, based on the day in its ID. IDs without a timestamp are hashed to negative shards."""
    day_shard = pmod(
        integer_divide(_id_micros(), DAY * MICROS_PER_SECOND), lit(_DAY_SHARDS)
    )
    return coalesce(
        day_shard, -1 - pmod(xxhash64("event_id"), lit(_HASH_SHARDS))
    ).alias("id_shard")


class EventHistory:
    """An insert-only table with one row per event ID, stored as `<path>/id_shard=<number>/part=<number>/`.

    The shard depends only on the ID, so duplicates always map to the same shard. Because IDs embed a timestamp,
    a load of recent ticks touches only a few shards regardless of the table's size.

    Compaction is tiered: every `parts_per_merge` parts of a shard are copied into one sorted directory under `_merged`,
    the same number of those into a larger one, and so on. The number of directories a lookup reads therefore grows
    logarithmically with the number of loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, parts_per_merge: int = PARTS_PER_MERGE
    ):
        self.spark = spark
        self._folder = Location(spark, path)
        self._log = PartitionedLog(spark, path, "id_shard")
        self._parts_per_merge = parts_per_merge

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all events. Pass `schema` if the table may be empty."""
        return self._read(
            [path for shard in self._log.values() for path in self.folders(shard)],
            schema,
        )

    def since(
        self, position: Mapping[str, int], schema: StructType
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the events inserted after `position`, along with the current position.

        Pass a position returned by a previous call, or `{}` to read from the beginning.
        """
        parts, current_position = self._log.since(position)
        return (
            self._read(parts, schema) if position else self.read(schema)
        ), current_position

    def folders(self, shard: str, after: int = 0) -> list[str]:
        """Return the fewest directories that cover each of a shard's parts numbered above `after` exactly once."""
        part_number, paths = self._log.length(shard), []
        while part_number > after:
            span = self._span(part_number)
            if span > 1 and self._merged(shard, part_number).exists():
                paths.append(self._merged(shard, part_number).path)
                part_number -= span
            else:
                paths.append(self._log.part(shard, part_number))
                part_number -= 1
        return paths

    def near(self, ticks: DataFrame) -> DataFrame:
        """Return a superset of the stored events whose IDs appear in `ticks`, using the schema of `ticks`."""
        return self._within(_get_shard_stats(ticks), ticks.schema)

    def insert(
        self, ticks: DataFrame, order_by: Sequence[str], load: str | None = None
    ) -> DataFrame:
        """Insert the first tick of each new event, and return the inserted rows. `ticks` should be materialized.

        Shards are committed one at a time. After a partial failure, the table stays readable and a rerun
        inserts only the events of the remaining shards. A completed load is not run again.
        """
        load_id = load or uuid4().hex

        def write_load(staging_dir: Location) -> None:
            shard_stats = _get_shard_stats(ticks) if self._log.values() else {}
            committed_parts = self._log.stored_parts(
                load_id, shard_stats if load else ()
            )
            new_events = self._unseen(ticks, order_by, shard_stats).select(
                "*", id_place(), id_shard()
            )
            new_parts = self._log.append(new_events, load_id, once=False)
            for shard in new_parts:
                self._merge(shard)
            parts = [
                "/".join(part.split("/")[-2:])
                for part in (*committed_parts, *new_parts.values())
            ]
            (staging_dir / "parts.json").write_text(json.dumps(parts))

        manifest_dir = self._folder / f"_finished/{load_id}"
        manifest_dir.create_once(write_load)
        parts = json.loads((manifest_dir / "parts.json").read_text())
        return self._read(
            [f"{self._folder.path}/{part}" for part in parts], ticks.schema
        )

    def _unseen(
        self, ticks: DataFrame, order_by: Sequence[str], shard_stats: Mapping[str, Row]
    ) -> DataFrame:
        events = first_per_key(ticks, ["event_id"], order_by)
        if not shard_stats:
            return events
        existing = self._within(shard_stats, ticks.schema)
        # A null-safe join would shuffle the events again, so the single event with a null ID is checked separately.
        has_null_id = col("event_id").isNull()
        tick_count = sum(stats.ticks for stats in shard_stats.values())
        return (
            events.filter(~(has_null_id & existing.filter(has_null_id).exists()))
            .join(
                prefilter_by_keys(existing, ticks, "event_id", tick_count),
                "event_id",
                "left_anti",
            )
            .select(*ticks.columns)
        )

    def _within(self, shard_stats: Mapping[str, Row], schema: StructType) -> DataFrame:
        """Read the given shards. Day shards are filtered by sort key range to enable data skipping on sorted files."""
        ranges = {
            shard: stats for shard, stats in shard_stats.items() if int(shard) >= 0
        }
        day_paths, hash_paths = (
            [path for shard in shards for path in self.folders(shard)]
            for shards in (ranges, shard_stats.keys() - ranges)
        )
        predicate = " OR ".join(
            f"id_place BETWEEN {stats.first} AND {stats.last}"
            for stats in ranges.values()
        )
        read_schema = StructType([*schema, StructField("id_place", LongType())])
        df = read_parquet_dirs(
            self.spark, day_paths, read_schema, recursiveFileLookup=True
        ).filter(predicate or "false")
        return df.drop("id_place").union(self._read(hash_paths, schema))

    def _span(self, part_number: int) -> int:
        """Return the number of parts covered by the compaction that ends at `part_number`, or 1 if there is none."""
        span = 1
        while part_number % (span * self._parts_per_merge) == 0:
            span *= self._parts_per_merge
        return span

    def _merged(self, shard: str, part_number: int) -> Location:
        return self._log.partition(shard) / f"_merged/{part_number}"

    def _merge(self, shard: str) -> None:
        last_part = self._log.length(shard)
        if (span := self._span(last_part)) > 1:
            df = read_parquet_dirs(
                self.spark,
                self.folders(shard, last_part - span),
                None,
                recursiveFileLookup=True,
            )
            sorted_df = df.orderBy("id_place", "event_id")
            self._merged(shard, last_part).create_once(
                lambda staging_dir: write_parquet(sorted_df, staging_dir.path)
            )

    def _read(self, paths: list[str], schema: StructType | None) -> DataFrame:
        return read_parquet_dirs(
            self.spark, paths, schema, recursiveFileLookup=True
        ).drop("id_place")


def _get_shard_stats(ticks: DataFrame) -> dict[str, Row]:
    """Return the tick count and the minimum (`first`) and maximum (`last`) sort key for each shard in `ticks`."""
    shard_stats = ticks.groupBy(id_shard()).agg(
        count("*").alias("ticks"),
        F.min(id_place()).alias("first"),
        F.max(id_place()).alias("last"),
    )
    return {str(row.id_shard): row for row in shard_stats.collect()}
