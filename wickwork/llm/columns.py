"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PACKED_COLUMN = "carried"


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes documents even when IDs are null or duplicated."""
    return xxhash64("doc_id", "text").alias("row_key")


def null_safe_key(column: str) -> Column:
    """Build a non-null join key from a column such as source or language, so that nulls form their own group."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def pack_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack all input columns into one struct to avoid name collisions, and select `extra_columns` alongside it."""
    return df.select(struct("*").alias(PACKED_COLUMN), *extra_columns)


def unpack_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse `pack_columns`. Each result column replaces the input column of the same name, or is appended."""
    remaining = {name.lower(): name for name in result_columns}
    columns = [
        remaining.pop(name.lower(), col(PACKED_COLUMN)[name].alias(name))
        for name in df.schema[PACKED_COLUMN].dataType.names
    ]
    return df.select(*columns, *remaining.values())


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against `excluded_df` on `row_key`, leaving their columns unchanged."""
    keys_df = excluded_df.select("row_key").distinct()
    return unpack_columns(
        pack_columns(docs, row_key()).join(
            keys_df.hint("shuffle_hash"), "row_key", "left_anti"
        )
    )
