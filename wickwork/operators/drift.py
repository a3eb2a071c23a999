"""Detect schema drift in incoming data and conform it to the bronze schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from wickwork.functions.rules import matched_condition_names
from wickwork.operators.ordering import first_per_key
from wickwork.schemas import BRONZE_POSITION, BRONZE_SCHEMA

_PLAIN_DECIMAL = r"^ *-?[0-9]+(?:\.[0-9]+)? *\z"


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between an actual and an expected schema. `retyped` maps columns to their actual types."""

    missing: list[str]
    extra: list[str]
    retyped: dict[str, str]


def detect_schema_drift(
    actual: StructType, expected: StructType = BRONZE_SCHEMA
) -> SchemaDrift:
    """Compare column names and types, ignoring column order and nullability."""
    return SchemaDrift(
        missing=[name for name in expected.names if name not in actual.names],
        extra=[name for name in actual.names if name not in expected.names],
        retyped={
            field.name: field.dataType.simpleString()
            for field in actual
            if field.name in expected.names
            and field.dataType != expected[field.name].dataType
        },
    )


def require_bronze_schema(df: DataFrame) -> None:
    """Raise if a bronze column is missing or has the wrong type, since row-level rules cannot handle that."""
    drift = detect_schema_drift(df.schema)
    if drift.missing or drift.retyped:
        raise ValueError(
            f"not a bronze table: missing {drift.missing}, retyped {drift.retyped}"
        )


def split_backfill(backfill: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a backfill with string prices and fractional volumes into bronze rows and rejected rows.

    Casting is strict: a price must be a plain decimal and a volume a 32-bit integer. Bronze rows are
    deduplicated by event id and have null position columns. Rejected rows are unchanged apart from an
    added `reasons` column.
    """
    price_str = col("price").cast("string")
    volume_int = col("volume").try_cast("int")
    price = when(price_str.rlike(_PLAIN_DECIMAL), price_str.try_cast("double"))
    volume = when(volume_int == col("volume"), volume_int)
    reasons = matched_condition_names(
        {
            "symbol_null": col("symbol").isNull(),
            "event_id_null": col("event_id").isNull(),
            "price_not_decimal": price.isNull(),
            "volume_not_integer": volume.isNull(),
        }
    )
    rejected = backfill.withColumn("reasons", reasons).filter(col("reasons") != "")

    order = (
        "ingestion_timestamp",
        "price",
        "volume",
        "symbol",
        "lacks_time",
        "source_timestamp",
    )
    valid = backfill.filter(reasons == "").withColumns(
        {
            "price": price,
            "volume": volume,
            "lacks_time": col("source_timestamp").isNull(),
        }
    )
    events = first_per_key(valid.select("event_id", *order), ["event_id"], order)
    null_position = {
        name: lit(None).cast(BRONZE_SCHEMA[name].dataType) for name in BRONZE_POSITION
    }
    return events.withColumns(null_position).select(*BRONZE_SCHEMA.names), rejected
