"""Decode JSON message payloads and build dead-letter records for malformed ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    get,
    inline,
    is_variant_null,
    least,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wickwork.functions.prices import is_finite
from wickwork.functions.times import parse_iso
from wickwork.schemas import MESSAGE_POSITION, TICK_SCHEMA

PAYLOAD_FIELDS = ("symbol", "price", "volume", "source_timestamp", "event_id")

# The tick schema with numeric fields as variants. A typed parse would accept a quoted "NaN" as a number,
# and keep the first value of a duplicate key if the last has a different type.
_WIRE_SCHEMA = StructType(
    [
        (
            field
            if field.dataType == StringType()
            else StructField(field.name, VariantType())
        )
        for field in TICK_SCHEMA
    ]
)

# Patterns for the publisher's exact layout: the five fields in order, plain numbers and strings without escapes.
_PLAIN_VALUES = {
    StringType(): r'"[#-\[\]-~ !]*"',
    DoubleType(): r"[1-9]\d*\.\d+",
    IntegerType(): r"[1-9]\d*",
}
_PUBLISHED_FIELDS = ", ?".join(
    f'"{field.name}": ?{_PLAIN_VALUES[field.dataType]}' for field in TICK_SCHEMA
)
_PUBLISHED_LAYOUT = rf"^\{{{_PUBLISHED_FIELDS}\}}\z"


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def has_published_layout() -> Column:
    """Return whether the payload matches the publisher's exact tick layout, or null for a null payload."""
    return col("msg_value").cast("string").rlike(_PUBLISHED_LAYOUT)


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse `text` into a single-element array. The element is null unless `text` is exactly one JSON object.

    `from_json` ignores trailing content, so the text is parsed as the first element of an array and accepted
    only if the second is a sentinel derived from its hash, which the payload itself cannot contain.
    `from_json` also continues past some syntax errors, which it reports in the corrupt record column `fault`.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":['), text, lit(',{"symbol":"'), sentinel, lit('"}]}')
    )
    wrapper_schema = StructType(
        [StructField("items", ArrayType(schema)), StructField("fault", StringType())]
    )
    parsed = from_json(
        wrapped,
        wrapper_schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"},
    )

    def unwrap(doc: Column) -> Column:
        return when(
            doc["fault"].isNull() & (get(doc["items"], 1)["symbol"] == sentinel),
            get(doc["items"], 0),
        )

    # `transform` lets the parsed result be referenced several times but evaluated only once.
    return transform(array(parsed), unwrap)


def _parse_tick(text: Column) -> Column:
    """Parse a payload with `_WIRE_SCHEMA`, returning null on failure.

    A price or volume that is an object with duplicate keys fails the whole parse. As a fallback, an object or
    array in either field is moved to another key and replaced with an empty string, which is still non-numeric.
    """
    sanitized = regexp_replace(text, r'"(price|volume)"\s*:\s*(?=[\[{])', '"$1":"","":')
    attempts = transform(
        array_distinct(array(text, sanitized)),
        lambda x: parse_json_strict(x, _WIRE_SCHEMA)[0],
    )
    return get(F.filter(attempts, lambda tick: tick.isNotNull()), 0)


def _decoded_struct(
    is_object: Column, has_all_fields: Column, *values: Column
) -> Column:
    fields = [
        value.alias(name) for name, value in zip(PAYLOAD_FIELDS, values, strict=True)
    ]
    return struct(
        is_object.alias("is_object"), has_all_fields.alias("has_all_fields"), *fields
    )


def _decode_parsed(tick: Column) -> Column:
    """Extract the fields of a payload parsed with `_WIRE_SCHEMA`."""
    price, volume = tick["price"], tick["volume"]
    not_null_checks = [tick[name].isNotNull() for name in TICK_SCHEMA.names]
    return _decoded_struct(
        tick.isNotNull(),
        least(*not_null_checks, ~is_variant_null(price), ~is_variant_null(volume)),
        tick["symbol"],
        when(
            schema_of_variant(price).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            price.try_cast("double"),
        ),
        when(schema_of_variant(volume) == "BIGINT", volume.try_cast("int")),
        tick["timestamp"],
        tick["event_id"],
    )


def _decode_published(tokens: Column) -> Column:
    """Extract the fields of a `_PUBLISHED_LAYOUT` payload that was split on double quotes."""
    symbol, price, volume, timestamp, event_id = (
        tokens[index] for index in (3, 6, 8, 11, 15)
    )
    # A numeric token has the form ":<number>,". The casts ignore surrounding spaces.
    price, volume = (
        substr(substring_index(token, ",", 1), lit(2)) for token in (price, volume)
    )
    values = (
        symbol,
        price.try_cast("double"),
        volume.try_cast("int"),
        timestamp,
        event_id,
    )
    return _decoded_struct(lit(True), lit(True), *values)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add the `TICK_SCHEMA` fields to batch or streaming messages without dropping any rows.

    A field is null if it is missing or the payload is not exactly one UTF-8 JSON object (`is_object`).
    The price is also null unless it is a number, and the volume unless it is a 32-bit integer.
    `has_all_fields` is true if all five had a non-null value of any type. Duplicate keys use the last value.

    Nearly all payloads match the publisher's layout and take a string-splitting fast path, which is about
    twice as fast as parsing and validating them. The rest fall back to `from_json`.
    """
    text = col("msg_value").cast("string")
    tokens = col("pieces")
    parsed = transform(array(_parse_tick(payload_text())), _decode_parsed)[0]
    return (
        messages.withColumn(
            "pieces", when(has_published_layout(), split(text, '"'))
        ).withColumn("published", when(tokens.isNotNull(), _decode_published(tokens)))
        # `inline` blocks predicate pushdown. Each filter pushed below a projection would decode the payload again.
        .select(*messages.columns, inline(array(coalesce("published", parsed))))
    )


def to_bronze(messages: DataFrame, keep_record_time: bool = False) -> DataFrame:
    """Return one bronze row per message with its raw fields, Kafka partition and offset, and ingestion time.

    `keep_record_time` adds the producer's record time as `kafka_timestamp`. Unlike ingestion time it is
    stable across replays, which makes it the better fallback for an unparseable tick timestamp.
    """
    record_time = (
        [col("msg_timestamp").alias("kafka_timestamp")] if keep_record_time else []
    )
    return decode_payloads(messages).select(
        *PAYLOAD_FIELDS,
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        current_timestamp().alias("ingestion_timestamp"),
        *record_time,
    )


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("long")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return deduplicated malformed messages, each with its first failure reason and original bytes."""
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(~col("has_all_fields"), "missing_field")
        .when(col("price").isNull() | ~is_finite(col("price")), "bad_price")
        .when(col("volume").isNull(), "bad_volume")
        .when(parse_iso(col("source_timestamp")).isNull(), "bad_timestamp")
    )
    message_cols = (*MESSAGE_POSITION, "msg_timestamp", "msg_key", "msg_value")
    return (
        decode_payloads(messages)
        .select(
            *message_cols,
            reason.alias("reason"),
            payload_bytes().alias("payload_bytes"),
        )
        .filter(col("reason").isNotNull())
        .distinct()
    )
