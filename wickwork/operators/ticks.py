"""Convert messages and bronze rows to ticks: event time derivation and shared filters for analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis

from wickwork.functions.prices import is_finite
from wickwork.functions.rules import PRICE_RANGE, VOLUME_RANGE, in_range
from wickwork.functions.times import MINUTE, floor_time, parse_iso, utc_date
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import first_per_key
from wickwork.operators.payloads import decode_payloads
from wickwork.schemas import LOG_ORDER, MESSAGE_POSITION


def with_event_time(df: DataFrame, fallback: str = "ingestion_timestamp") -> DataFrame:
    """Add `event_time` from the source timestamp. If parsing fails, use `fallback` and set `time_estimated`."""
    source_time = col("own_time")
    return (
        df.withColumn("own_time", parse_iso(col("source_timestamp")))
        .withColumns(
            {
                "event_time": coalesce(source_time, col(fallback)),
                "time_estimated": source_time.isNull(),
            }
        )
        .drop("own_time")
    )


def with_calendar(ticks: DataFrame) -> DataFrame:
    """Add the UTC minute (`window_start`) and date (`trade_date`) of each tick's event time."""
    return ticks.withColumns(
        {
            "window_start": floor_time("event_time", MINUTE),
            "trade_date": utc_date("event_time"),
        }
    )


def with_listed_flag(df: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Add a `listed` flag for symbols with an exact match in `listed_symbols`, which must have no duplicates."""
    flagged = lookup_join(
        df,
        listed_symbols.select("symbol", lit(True).alias("listed")),
        ["symbol"],
        "left",
    )
    return flagged.withColumn("listed", col("listed").isNotNull())


def is_usable() -> Column:
    """Check that a row has the fields required for a candle: a symbol, a finite price and a volume."""
    return (
        col("symbol").isNotNull() & is_finite(col("price")) & col("volume").isNotNull()
    )


def is_priced() -> Column:
    """Check that a row has a symbol and a price within `PRICE_RANGE`."""
    return col("symbol").isNotNull() & in_range("price", PRICE_RANGE)


def message_ticks(messages: DataFrame, condition: Column) -> DataFrame:
    """Decode and filter messages, then add event time with the record timestamp as the fallback."""
    return with_event_time(decode_payloads(messages).filter(condition), "msg_timestamp")


def usable_ticks(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that the streaming alert job would aggregate into candles, including duplicates."""
    return with_calendar(with_event_time(bronze.filter(is_usable())))


def priced_ticks(
    bronze: DataFrame, listed_symbols: DataFrame, fallback: str = "ingestion_timestamp"
) -> DataFrame:
    """Return ticks for listed symbols with an in-range price, including duplicates."""
    filtered = lookup_join(
        bronze.filter(is_priced()), listed_symbols, ["symbol"], "left_semi"
    )
    return with_calendar(with_event_time(filtered, fallback))


def traded_ticks(
    bronze: DataFrame, listed_symbols: DataFrame, fallback: str = "ingestion_timestamp"
) -> DataFrame:
    """Return ticks for listed symbols with an in-range price and volume, including duplicates."""
    return priced_ticks(
        bronze.filter(in_range("volume", VOLUME_RANGE)), listed_symbols, fallback
    )


def valid_ticks(
    bronze: DataFrame, listed_symbols: DataFrame, fallback: str = "ingestion_timestamp"
) -> DataFrame:
    """Return ticks that pass all validation rules, including duplicates."""
    return traded_ticks(
        bronze.filter(col("event_id").isNotNull()), listed_symbols, fallback
    )


def clean_ticks(bronze: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return the first valid row per event ID, with the event's valid row count in `valid_rows`.

    Validation runs before deduplication, so an earlier invalid row can't displace a valid one with the same ID.
    """
    columns = (
        "event_id",
        "symbol",
        "price",
        "volume",
        "event_time",
        "time_estimated",
        *LOG_ORDER,
    )
    valid = valid_ticks(bronze, listed_symbols).select(*columns)
    return with_calendar(
        first_per_key(valid, ["event_id"], LOG_ORDER, valid_rows=count("*"))
    )


def message_event_times(messages: DataFrame) -> DataFrame:
    """Return each distinct message's event time and whether it fell back to the record timestamp."""
    decoded = with_event_time(decode_payloads(messages), "msg_timestamp")
    return (
        decoded.select(*MESSAGE_POSITION, "event_time", "time_estimated")
        .distinct()
        .select(
            *MESSAGE_POSITION,
            "event_time",
            unix_millis("event_time").alias("event_ms"),
            floor_time("event_time", MINUTE).alias("window_start"),
            col("time_estimated").alias("from_record"),
        )
    )
