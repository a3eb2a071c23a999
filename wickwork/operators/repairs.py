"""Repair malformed payloads when the fix is unambiguous. Values are never guessed, trimmed or case-normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_replace,
    timestamp_seconds,
    try_element_at,
    when,
)

from wickwork.functions.prices import is_finite
from wickwork.functions.rules import matched_condition_names
from wickwork.functions.times import parse_iso
from wickwork.operators.census import parse_tagged_entries, tagged_payload, untag_value
from wickwork.schemas import TICK_SCHEMA

_JSON_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})( [0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_EPOCH_SECONDS = (0, 2**32 - 1)


def with_repairs(malformed: DataFrame) -> DataFrame:
    """Add the recovered tick fields and the `repairs` applied. `repairs` is null for unrepairable messages.

    `names` reads a missing field from its capitalised key. `price` and `volume` parse quoted numbers.
    `timestamp` parses an integer as epoch seconds, or 'DD/MM/YYYY HH:MM:SS' as UTC.
    """

    def get_entry(name: str) -> Column:
        return try_element_at(
            F.filter("entries", lambda field: field["key"] == f"s{name}"), lit(-1)
        )

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        return when(
            untag_value(col(name)).rlike(rf"^{pattern}\z"), untag_value(col(name))
        ).try_cast(data_type)

    def is_string(name: str) -> Column:
        return col(name).startswith("s")

    parsed = malformed.withColumn("marked", tagged_payload()).withColumn(
        "entries", parse_tagged_entries(col("marked"))
    )
    fields = parsed.withColumns(
        {
            "renamed": greatest(
                *(get_entry(name).isNull() for name in TICK_SCHEMA.names)
            ),
            **{
                name: coalesce(get_entry(name), get_entry(name.capitalize()))["value"]
                for name in TICK_SCHEMA.names
            },
        }
    )
    raw_time = untag_value(col("timestamp"))
    epoch_seconds = parse_number("timestamp", _JSON_INTEGER, "long")
    event_time = when(
        is_string("timestamp"),
        parse_iso(regexp_replace(raw_time, _DAY_FIRST, "$3-$2-$1$4")),
    ).when(epoch_seconds.between(*_EPOCH_SECONDS), timestamp_seconds(epoch_seconds))
    repair_conditions = {
        "names": col("renamed"),
        "price": is_string("price"),
        "volume": is_string("volume"),
        "timestamp": parse_iso(raw_time).isNull(),
    }
    ticks = fields.select(
        *malformed.columns,
        untag_value(col("symbol")).alias("symbol"),
        parse_number("price", _JSON_NUMBER, "double").alias("price"),
        parse_number("volume", _JSON_INTEGER, "int").alias("volume"),
        untag_value(col("event_id")).alias("event_id"),
        event_time.alias("event_time"),
        matched_condition_names(repair_conditions).alias("repairs"),
    )
    not_null_checks = [
        col(name).isNotNull()
        for name in ("symbol", "price", "volume", "event_id", "event_time")
    ]
    return ticks.withColumn(
        "repairs",
        when(least(*not_null_checks) & is_finite(col("price")), col("repairs")),
    )
