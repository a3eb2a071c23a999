"""Progress tracking for incremental jobs that read bronze, including detection of backdated rows."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from wickwork.functions.times import utc_date
from wickwork.sources.tables import VersionedTable


class IngestionIncrement(NamedTuple):
    """The count of new rows for one ingestion date, and their latest ingestion time in epoch microseconds."""

    day: date
    rows: int
    reach: int


@dataclass(frozen=True)
class BronzeProgress:
    """The ingestion-time high-water mark (`reach`, in epoch microseconds) and processed row counts per ingestion date.

    Backfilled rows keep their original ingestion times, so they can land below the high-water mark.
    The row counts are used to detect them.
    """

    reach: int | None = None
    rows: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, table: VersionedTable) -> BronzeProgress:
        """Load the progress stored with a table's latest version."""
        return cls(**json.loads(table.last_load or "{}"))

    def as_load(self) -> str:
        return json.dumps(asdict(self))

    def is_new(self) -> Column:
        """Return a predicate matching bronze rows ingested after the high-water mark."""
        if self.reach is None:
            return lit(True)
        return col("ingestion_timestamp") > timestamp_micros(lit(self.reach))

    def compare(
        self, bronze: DataFrame
    ) -> tuple[dict[date, int], list[IngestionIncrement]]:
        """Return the dates that received backdated rows, and an increment for each date with new rows.

        Each backdated date maps to its total row count at or below the high-water mark. Only one column of bronze
        is scanned. A date that has lost rows, e.g. to a retention job, is treated as unchanged.
        """
        counts_df = bronze.groupBy(self.is_new(), utc_date("ingestion_timestamp")).agg(
            F.count("*"), F.max(unix_micros("ingestion_timestamp"))
        )
        stats = sorted(counts_df.collect())
        backdated = {
            day: count
            for is_new, day, count, _ in stats
            if not is_new and count > self.rows.get(str(day), 0)
        }
        return backdated, [
            IngestionIncrement(*values) for is_new, *values in stats if is_new
        ]

    def recounted(self, backdated: dict[date, int]) -> BronzeProgress:
        return BronzeProgress(
            self.reach,
            self.rows | {str(day): count for day, count in backdated.items()},
        )

    def after(self, increment: IngestionIncrement) -> BronzeProgress:
        day = str(increment.day)
        return BronzeProgress(
            increment.reach, self.rows | {day: self.rows.get(day, 0) + increment.rows}
        )
