"""Test data builders for ticks, messages and tables. All data is synthetic."""

import json
import os
import time
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, SYMBOL_SCHEMA
from wickwork.sources.topics import FolderTopic

BASE_TIME = datetime(2025, 3, 4, 15)
DAY = 86_400


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def tick(seconds: float, price: float | None = 100.0, **changes: object) -> dict:
    """Build a tick payload in the publisher's format, with `changes` overriding the defaults."""
    symbol = changes.get("symbol", "AAA")
    micros = (at(seconds) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    timestamp = f"{at(seconds).isoformat()}+00:00"
    defaults = {
        "symbol": symbol,
        "price": price,
        "volume": 100,
        "timestamp": timestamp,
        "event_id": f"{symbol}-{micros}",
    }
    return defaults | changes


def make_message(
    offset: int, payload: dict | bytes | None, partition: int = 0, sent: float = 0
) -> dict:
    """Build a message row for the ticks topic."""
    is_tick = isinstance(payload, dict)
    return {
        "msg_key": str(payload.get("symbol")).encode() if is_tick else None,
        "msg_value": json.dumps(payload).encode() if is_tick else payload,
        "topic": "ticks",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at(sent),
        "msg_timestamp_type": 0,
    }


def make_bronze_row(
    offset: int, payload: dict, partition: int = 0, ingested: float = 600
) -> dict:
    """Build a bronze row from a payload."""
    lineage = {
        "kafka_partition": partition,
        "kafka_offset": offset,
        "ingestion_timestamp": at(ingested),
    }
    return {**payload, "source_timestamp": payload.get("timestamp"), **lineage}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark: SparkSession, *payloads: dict) -> DataFrame:
    """Build a bronze DataFrame, assigning offsets in payload order."""
    return make_df(
        spark,
        [make_bronze_row(offset, payload) for offset, payload in enumerate(payloads)],
    )


def make_messages_df(spark: SparkSession, *payloads: dict | bytes | None) -> DataFrame:
    """Build a DataFrame of messages, assigning offsets in payload order."""
    return make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def symbols(spark: SparkSession, *names: str) -> DataFrame:
    return make_df(spark, [{"symbol": name} for name in names], SYMBOL_SCHEMA)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all published text files under `output_dir`."""
    files = [
        file for file in output_dir.rglob("part-*.txt") if "_drafts" not in file.parts
    ]
    return sorted(
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    )


class TopicFeeder:
    """Test producer for a `FolderTopic`. Each delivery writes one file, which a stream reads as one micro-batch."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir()
        self.topic = FolderTopic(str(topic_dir), files_per_batch=1)
        self._folder = topic_dir
        self._files = 0
        self._next_offset = 0

    def send(self, *payloads: dict | bytes | None) -> None:
        """Append payloads to the topic at the next offsets."""
        self.deliver(
            make_message(offset, payload)
            for offset, payload in enumerate(payloads, self._next_offset)
        )
        self._next_offset += len(payloads)

    def deliver(self, messages: Iterable[dict]) -> None:
        self._files += 1
        staging_path = self._folder / "_draft"
        pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), staging_path)
        os.utime(staging_path, (time.time() + self._files,) * 2)
        staging_path.rename(self._folder / f"{self._files:04d}.parquet")
