"""The tick topic, backed by Kafka or by a Parquet directory for replays and running without a broker."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.types import LongType, StructField, StructType

from wickwork.functions.offsets import start_offset_filter
from wickwork.schemas import MESSAGE_SCHEMA
from wickwork.sources.files import (
    Location,
    read_parquet_dirs,
    stream_parquet,
    write_parquet,
)

# The columns of Spark's Kafka source, in MESSAGE_SCHEMA order.
KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)

# Require acks from all in-sync replicas, enable idempotence so retries do not create duplicates,
# and send messages in small compressed batches.
PRODUCER_SETTINGS = {
    "acks": "all",
    "retries": "3",
    "enable.idempotence": "true",
    "linger.ms": "5",
    "batch.size": "16384",
    "compression.type": "snappy",
}
# Sentinel for a partition's earliest offset in the Kafka source options.
_EARLIEST = -2
_PUBLISHED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField("sequence_no", LongType())]
)


class Topic(Protocol):
    """A partitioned log of messages that conform to `MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream messages, tolerating missing offsets.

        Each partition starts at its offset in `start_offsets` (default: earliest). Earlier messages are not fetched.
        """

    def partition_numbers(self, spark: SparkSession) -> list[int]:
        """Return the topic's partition IDs."""

    def send(self, messages: DataFrame) -> int | None:
        """Publish rows of `sequence_no`, `msg_key` and `msg_value`, blocking until all are written.

        Implementations that deduplicate skip previously sent messages and return the number of new ones written.
        """


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match `MESSAGE_SCHEMA`."""
    return records.select(*KAFKA_COLUMNS).toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath.

    The broker deduplicates producer retries. A retried Spark task resends its messages with the same
    event IDs, which consumers use to deduplicate them.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None

    def read_options(
        self,
        start_offsets: Mapping[int, int] | None = None,
        partitions: Iterable[int] = (),
    ) -> dict[str, str]:
        """Build the Kafka source options. With `start_offsets`, pass all `partitions`: each needs an offset."""
        offsets = {
            self.name: {
                partition: (start_offsets or {}).get(partition, _EARLIEST)
                for partition in partitions
            }
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": json.dumps(offsets) if start_offsets else "earliest",
            "failOnDataLoss": "false",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        producer_options = {
            f"kafka.{key}": value for key, value in PRODUCER_SETTINGS.items()
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read, self.read_options())

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        options = self.read_options(
            start_offsets, self.partition_numbers(spark) if start_offsets else ()
        )
        # Filter as well, because a checkpoint overrides `startingOffsets` and may lag behind `start_offsets`.
        return self._load(spark, spark.readStream, options).filter(
            start_offset_filter(start_offsets or {})
        )

    def partition_numbers(self, spark: SparkSession) -> list[int]:
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            {"bootstrap.servers": self.servers}
        )
        try:
            return list(
                range(
                    len(
                        admin.describeTopics([self.name])
                        .allTopicNames()
                        .get()[self.name]
                        .partitions()
                    )
                )
            )
        finally:
            admin.close()

    def send(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.write_options()).save()

    def _load(
        self, spark: SparkSession, reader, options: Mapping[str, str]
    ) -> DataFrame:
        # Without minPartitions, a hot Kafka partition would be read by a single task.
        min_partitions = spark.sparkContext.defaultParallelism
        return from_kafka_columns(
            reader.format("kafka").load(minPartitions=min_partitions, **options)
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Each batch is committed atomically as `sent_<next offset>_<min sequence_no>_<max sequence_no>`. Its offsets
    are higher than those of all earlier batches, with gaps between tasks. Previously sent messages are deduplicated
    by sequence number, key and value, reading only the batches with overlapping sequence ranges.
    """

    path: str
    files_per_batch: int | None = None
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_numbered(spark).drop("sequence_no")

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all messages with their `sequence_no`, which is null for externally written files."""
        return read_parquet_dirs(
            spark, [self.path], _PUBLISHED_MESSAGE_SCHEMA, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        ).filter(start_offset_filter(start_offsets or {}))

    def partition_numbers(self, spark: SparkSession) -> list[int]:
        return sorted(
            partition
            for (partition,) in self.read(spark)
            .select("msg_partition")
            .distinct()
            .collect()
        )

    def send(self, messages: DataFrame) -> int:
        topic_dir = Location(messages.sparkSession, self.path)
        entries = topic_dir.names("[^_.]*")
        batches = {
            name: [int(part) for part in name.split("_")[1:]]
            for name in entries
            if name.startswith("sent_")
        }
        records = self._unsent(messages, batches).select(
            "msg_key",
            "msg_value",
            lit(topic_dir.path.rpartition("/")[2]).alias("topic"),
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("msg_partition"),
            (
                self._next_offset(topic_dir, entries, batches)
                + monotonically_increasing_id()
            ).alias("msg_offset"),
            current_timestamp().alias("msg_timestamp"),
            lit(0).alias("msg_timestamp_type"),
            col("sequence_no").cast("long"),
        )
        staging = topic_dir / f"_drafts/{uuid4().hex}"
        with staging.temporary_folder():
            write_parquet(records, (staging / "rows").path)
            staged_df = read_parquet_dirs(
                topic_dir.spark, [(staging / "rows").path], _PUBLISHED_MESSAGE_SCHEMA
            )
            bound_exprs = (
                F.max("msg_offset") + 1,
                F.min("sequence_no"),
                F.max("sequence_no"),
            )
            message_count, *bounds = staged_df.agg(count("*"), *bound_exprs).first()
            if message_count:
                (staging / "rows").publish_as(
                    topic_dir / "sent_{}_{}_{}".format(*bounds)
                )
        return message_count

    def _unsent(
        self, messages: DataFrame, batches: Mapping[str, list[int]]
    ) -> DataFrame:
        min_seq, max_seq = (
            messages.agg(F.min("sequence_no"), F.max("sequence_no")).first()
            if batches
            else (None, None)
        )
        if min_seq is None:
            return messages
        overlapping = [
            f"{self.path}/{name}"
            for name, (_, low, high) in batches.items()
            if low <= max_seq and min_seq <= high
        ]
        sent_df = read_parquet_dirs(
            messages.sparkSession, overlapping, _PUBLISHED_MESSAGE_SCHEMA
        ).alias("earlier")
        join_keys = ("sequence_no", "msg_key", "msg_value")
        join_condition = [
            col(f"new.{key}").eqNullSafe(col(f"earlier.{key}")) for key in join_keys
        ]
        return messages.alias("new").join(
            sent_df.filter(col("sequence_no").between(min_seq, max_seq)),
            join_condition,
            "left_anti",
        )

    def _next_offset(
        self, topic_dir: Location, entries: list[str], batches: Mapping[str, list[int]]
    ) -> int:
        end_offsets = [end_offset for end_offset, *_ in batches.values()]
        if external_paths := [
            f"{topic_dir.path}/{name}" for name in entries if name not in batches
        ]:
            external_df = read_parquet_dirs(
                topic_dir.spark,
                external_paths,
                MESSAGE_SCHEMA,
                recursiveFileLookup=True,
            )
            end_offsets.append(external_df.agg(F.max("msg_offset") + 1).first()[0] or 0)
        return max(end_offsets, default=0)


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Open a topic from a Kafka URI ('kafka://host:port[,host:port]/name') or a directory path.

    `batch_limit` caps the micro-batch size, in messages for Kafka and in files for a directory.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address, batch_limit)
    servers, _, topic_name = address.removeprefix("kafka://").partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, topic_name, batch_limit)
