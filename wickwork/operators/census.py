"""Schemaless profiling of the fields and JSON types that producers actually send."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    left,
    lit,
    map_entries,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from wickwork.functions.offsets import count_distinct_offsets, offset_word
from wickwork.operators.payloads import (
    has_published_layout,
    parse_json_strict,
    payload_text,
)
from wickwork.schemas import TICK_SCHEMA

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first-seen and last-seen timestamps.

    Messages are pre-aggregated by layout, so only the few resulting rows are exploded into fields.
    """
    layout_counts = (
        _with_layout(messages)
        .groupBy("published", "layout", "msg_partition", offset_word("msg_offset"))
        .agg(
            count_distinct_offsets("msg_offset").alias("messages"),
            F.min("msg_timestamp").alias("earliest"),
            F.max("msg_timestamp").alias("latest"),
        )
    )
    types = [
        "string" if field.dataType == StringType() else "number"
        for field in TICK_SCHEMA
    ]
    expected = array(
        *[
            _field_struct(lit(name), lit(dtype))
            for name, dtype in zip(TICK_SCHEMA.names, types)
        ]
    )
    layout = col("layout")
    subsequent_names = F.slice(layout["field_name"], col("place") + 2, size(layout))
    return (
        layout_counts.withColumn(
            "layout", when(col("published"), expected).otherwise(layout)
        )
        # With a non-outer explode, Spark would infer a filter that parses every payload again.
        .select("*", posexplode_outer(layout).alias("place", "field"))
        .filter(~array_contains(subsequent_names, col("field.field_name")))
        .groupBy("field.field_name", "field.json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("earliest").alias("first_seen"),
            F.max("latest").alias("last_seen"),
        )
        .withColumn(
            "expected", array_contains(expected, struct("field_name", "json_type"))
        )
    )


def _field_struct(name: Column, json_type: Column) -> Column:
    return struct(name.alias("field_name"), json_type.alias("json_type"))


def tagged_payload() -> Column:
    """Prefix every JSON string in the payload with an "s" tag, so "1" and 1 stay distinct when parsed as strings."""
    return regexp_replace(payload_text(), _JSON_STRING, '"s$1"')


def parse_tagged_entries(tagged_json: Column) -> Column:
    """Parse a tagged payload into `key`/`value` entries, keeping the tags; null unless it is a single JSON object."""
    return map_entries(
        parse_json_strict(tagged_json, MapType(StringType(), StringType()))[0]
    )


def untag_value(value: Column) -> Column:
    """Strip the tags from a value, returning the contents of a string or the JSON text of any other type."""
    untagged_json = regexp_replace(value, _JSON_STRING.replace('"', '"s', 1), '"$1"')
    return when(value.startswith("s"), substr(value, lit(2))).otherwise(untagged_json)


def _with_layout(messages: DataFrame) -> DataFrame:
    """Add a `published` flag for payloads in the publisher's layout, and the field `layout` of other JSON objects."""
    tagged_json = when(~col("published"), tagged_payload())
    entries = parse_tagged_entries(col("marked"))
    layout = transform(
        entries,
        lambda entry: _field_struct(
            substr(entry["key"], lit(2)), _json_type(entry["value"])
        ),
    )
    flagged = messages.withColumn("published", has_published_layout())
    return flagged.withColumn("marked", tagged_json).withColumn("layout", layout)


def _json_type(tagged_value: Column) -> Column:
    first_char = left(tagged_value, lit(1))
    return (
        when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
