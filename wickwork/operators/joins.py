"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wickwork.session import shuffle_partitions

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
NUM_SALTS = 16
# A key outside the HOT_KEYS most frequent can hold at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 50_000
ROWS_PER_SALT = 200
# Salts are hash-partitioned, so many are needed per task to balance the load.
SALTS_PER_TASK = 16

_HASH_BYTES = 8
# Prefiltering pays off once the filtered side is this many times the size of the broadcast hashes.
_PREFILTER_RATIO = 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. It is very large when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough. Intended for joins without hot keys."""
    return (
        broadcast(lookup)
        if estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES
        else lookup
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    load: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, using a broadcast for a small lookup and salting for a large one.

    If `load` names a lookup column with each key's row count, only hot keys are salted; see `salted_join`.
    """
    if estimate_size_bytes(lookup) <= limit_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    if load is not None:
        return salted_join(df, lookup, keys, load, spark_partition_id(), how)
    # Salting by partition id spreads even identical rows, and is stable across task retries.
    salted = df.withColumn("salt", spark_partition_id() % NUM_SALTS)
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    load: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting only the hot keys.

    `load` names the lookup column with each key's row count. Salts are hashed from `salt_by`, and their
    number scales with that count, so the lookup barely grows. The lookup is read more than once and
    should be materialized.
    """
    max_salts = SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salts = least(ceil(col(load) / ROWS_PER_SALT), lit(max_salts))
    top_keys = (
        lookup.filter(col(load) > ROWS_PER_SALT)
        .orderBy(desc(load), *keys)
        .limit(HOT_KEYS)
    )
    hot_keys = broadcast(
        top_keys.groupBy(xxhash64(*keys).alias("hot_key")).agg(
            F.max(salts).alias("salts")
        )
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, xxhash64(*keys) == col("hot_key"), "left")
        return joined.withColumn("salt", salt).drop("hot_key", "salts")

    num_salts = coalesce("salts", lit(1))
    salted = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "salt"], how).drop(
        "salt"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, wanted_rows: int
) -> DataFrame:
    """Drop most rows of `df` whose key is not in `keys_df`, so a later join does not have to shuffle them.

    The key hashes are broadcast, so `df` is returned unchanged unless `wanted_rows`, the row count of
    `keys_df`, is small enough.
    """
    if wanted_rows * _HASH_BYTES > min(
        BROADCAST_LIMIT_BYTES, estimate_size_bytes(df) // _PREFILTER_RATIO
    ):
        return df
    hashes = keys_df.select(xxhash64(key).alias("wanted_hash"))
    return df.join(broadcast(hashes), xxhash64(key) == col("wanted_hash"), "left_semi")
