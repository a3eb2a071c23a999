"""Schemas, keys and sort orders shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The JSON payload of a message.
TICK_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("timestamp", StringType()),
        StructField("event_id", StringType()),
    ]
)

# A message on the tick topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_timestamp", TimestampType()),
        StructField("msg_timestamp_type", IntegerType()),
    ]
)

# A bronze table row: the parsed payload, Kafka partition and offset, and ingestion timestamp.
BRONZE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("source_timestamp", StringType()),
        StructField("event_id", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)

# The symbol allowlist.
SYMBOL_SCHEMA = StructType([StructField("symbol", StringType())])

# An offset commit log entry. The highest commit ID takes precedence for each consumer group and partition.
COMMIT_SCHEMA = StructType(
    [
        StructField("commit_id", LongType()),
        StructField("consumer_group", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("next_offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

# Deduplication keys: MESSAGE_POSITION for messages and LOG_ORDER for bronze rows.
MESSAGE_POSITION = ("msg_partition", "msg_offset")
BRONZE_POSITION = ("kafka_partition", "kafka_offset")
LOG_ORDER = (*BRONZE_POSITION, "ingestion_timestamp")

# Event-time order, with ties broken by log order to keep results deterministic.
MESSAGE_TIME_ORDER = ("event_time", *MESSAGE_POSITION)
TIME_ORDER = ("event_time", *LOG_ORDER)

SYMBOL_MINUTE = ("symbol", "window_start")
SYMBOL_DAY = ("symbol", "trade_date")
