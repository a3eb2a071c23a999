"""Serialize quotes, alerts and repaired ticks as topic messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    row_number,
    shiftleft,
    struct,
    to_json,
    unix_micros,
)

from wickwork.functions.records import format_candle_json
from wickwork.functions.times import MINUTE, format_iso, window_index
from wickwork.operators.ticks import is_usable


def is_publishable() -> Column:
    """Check whether a quote has a symbol, a finite price, a volume and a timestamp."""
    return is_usable() & col("quoted_at").isNotNull()


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Encode each publishable quote as a UTF-8 message, with the symbol as key and the tick JSON as value.

    The event id is derived from the symbol and quote timestamp, so a resent quote has the same id.
    """
    tick = struct(
        "symbol",
        F.round("price", 2).alias("price"),
        "volume",
        format_iso("quoted_at").alias("timestamp"),
        concat_ws("-", "symbol", unix_micros("quoted_at")).alias("event_id"),
    )
    return quotes.filter(is_publishable()).select(
        col("quote_id").alias("sequence_no"),
        col("symbol").cast("binary").alias("msg_key"),
        to_json(tick).cast("binary").alias("msg_value"),
    )


def encode_alerts(candles: DataFrame) -> DataFrame:
    """Encode each alerting candle as a message.

    The input must contain complete minutes for sequence numbers to be stable across retries.
    """
    rank_in_minute = row_number().over(
        Window.partitionBy("window_start").orderBy("symbol")
    )
    return candles.filter("alert").select(
        (shiftleft(window_index("window_start", MINUTE), 32) + rank_in_minute).alias(
            "sequence_no"
        ),
        col("symbol").cast("binary").alias("msg_key"),
        format_candle_json().cast("binary").alias("msg_value"),
    )


def encode_repaired(ticks: DataFrame) -> DataFrame:
    """Encode each repaired tick as a message.

    The sequence number is derived from the malformed message's partition and offset so retries can be detected.
    """
    tick = struct(
        "symbol",
        "price",
        "volume",
        format_iso("event_time").alias("timestamp"),
        "event_id",
    )
    return ticks.select(
        shiftleft("msg_offset", 16)
        .bitwiseXOR(col("msg_partition"))
        .alias("sequence_no"),
        col("symbol").cast("binary").alias("msg_key"),
        to_json(tick).cast("binary").alias("msg_value"),
    )
