"""Table profiling: schema description, row preview, column statistics and stratified sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from wickwork.functions.offsets import count_distinct_offsets, offset_word
from wickwork.functions.prices import is_finite
from wickwork.operators.joins import lookup_join
from wickwork.schemas import LOG_ORDER
from wickwork.sources.scratch import materialize

HEAD_ROWS = 10
SAMPLE_ROWS_PER_SYMBOL = 20

# With this many candidates beyond twice the sample size, the probability of having too few is below 1e-30.
_OVERSAMPLE_MARGIN = 100


def describe_schema(df: DataFrame) -> list[str]:
    """Return one line per column with its name, type and nullability."""
    return [
        f"{field.name}: {field.dataType.simpleString()} ({'nullable' if field.nullable else 'not null'})"
        for field in df.schema
    ]


def first_rows(bronze: DataFrame, count: int = HEAD_ROWS) -> DataFrame:
    """Return the first `count` rows in log order, with a 1-based row number and the table's total row count."""
    other_cols = [name for name in bronze.columns if name not in LOG_ORDER]
    sorted_rows = sort_array(collect_list(struct(*LOG_ORDER, *other_cols)))
    head = bronze.orderBy(*LOG_ORDER).limit(count).agg(sorted_rows.alias("head"))
    return head.select(posexplode("head").alias("place", "row")).select(
        (col("place") + 1).alias("row_no"),
        *[f"row.{name}" for name in bronze.columns],
        bronze.agg(F.count("*")).scalar().alias("total_rows"),
    )


def _magnitude(value: Column, data_type: DataType) -> Column:
    """Return the input for min/max statistics: a finite number, string length or epoch seconds, otherwise null."""
    if isinstance(data_type, NumericType):
        return when(is_finite(value.cast("double")), value)
    if isinstance(data_type, StringType):
        return length(value)
    return unix_seconds(value) if isinstance(data_type, TimestampType) else lit(None)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of every column.

    Each column is aggregated separately. With columnar files this reads every byte once, as a single pass
    would, but shuffles narrow values instead of one wide row per column and input row.
    """
    value, frequency = col("value"), col("count")
    profiles = [
        df.groupBy(col(field.name).alias("value"))
        .count()
        .agg(
            lit(field.name).alias("column_name"),
            zeroifnull(F.sum(frequency)).alias("row_count"),
            zeroifnull(F.sum(when(value.isNull(), frequency))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(_magnitude(value, field.dataType)).cast("double").alias("min_value"),
            F.max(_magnitude(value, field.dataType)).cast("double").alias("max_value"),
        )
        for field in df.schema
    ]
    return reduce(DataFrame.unionByName, profiles)


def stratified_sample(
    bronze: DataFrame, per_symbol: int = SAMPLE_ROWS_PER_SYMBOL, seed: int = 0
) -> DataFrame:
    """Sample up to `per_symbol` distinct rows per symbol, adding the symbol's row count as `group_rows`.

    Rows are ranked by a hash of their log position and the lowest are kept, so the sample is uniform and
    independent of row order. A threshold on the hash ensures that only likely candidates are shuffled.
    """
    word_counts = bronze.groupBy(
        "symbol", "ingestion_timestamp", "kafka_partition", offset_word("kafka_offset")
    ).agg(count_distinct_offsets("kafka_offset").alias("rows"))
    stratum_sizes = materialize(
        word_counts.groupBy("symbol").agg(F.sum("rows").alias("group_rows")), "strata"
    )
    # Wrap the join key in a struct to make the join null-safe.
    stratum = struct("symbol").alias("stratum")
    with_sizes = lookup_join(
        bronze.select("*", stratum),
        stratum_sizes.select(stratum, "group_rows"),
        ["stratum"],
    )

    sample_key = xxhash64(lit(seed), *LOG_ORDER) / 2.0**64 + 0.5
    candidates = with_sizes.filter(
        sample_key * col("group_rows") <= 2 * per_symbol + _OVERSAMPLE_MARGIN
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(sample_key, *LOG_ORDER)
    )
    sampled = candidates.withColumn("place", rank).filter(col("place") <= per_symbol)
    return sampled.select(*bronze.columns, "group_rows")
