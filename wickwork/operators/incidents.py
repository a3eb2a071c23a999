"""Diagnose the sources of bad rows: feed incidents and misformatted symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    regexp_replace,
    translate,
    upper,
    when,
)

from wickwork.functions.rules import violations
from wickwork.functions.times import MINUTE, floor_time, add_seconds
from wickwork.operators.joins import lookup_join
from wickwork.operators.sessions import merge_spans
from wickwork.operators.ticks import with_listed_flag

# A minute's bad rows must reach both thresholds, so one bad tick in a low-traffic minute is not an incident.
INCIDENT_MIN_PCT = 10
INCIDENT_MIN_ROWS = 3

# Code point offset from the printable ASCII characters to their Unicode full-width forms.
_FULL_WIDTH_SHIFT = 0xFEE0
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(chr(ord(character) + _FULL_WIDTH_SHIFT) for character in _ASCII)
_PADDING = r"(?U)^\s+|\s+\z"


def detect_feed_incidents(
    bronze: DataFrame,
    listed: DataFrame,
    min_pct: int = INCIDENT_MIN_PCT,
    min_rows: int = INCIDENT_MIN_ROWS,
) -> DataFrame:
    """Merge consecutive ingestion minutes that reach both thresholds into incidents, with the most violated rule."""
    rules, bad_rows = violations(), col("bad_rows")
    incident_minutes = (
        with_listed_flag(bronze, listed)
        .groupBy(floor_time("ingestion_timestamp", MINUTE).alias("start"))
        .agg(
            count("*").alias("row_count"),
            count_if(greatest(*rules.values())).alias("bad_rows"),
            *[count_if(is_violated).alias(rule) for rule, is_violated in rules.items()],
        )
        .filter((bad_rows >= min_rows) & (bad_rows * 100 >= col("row_count") * min_pct))
        .withColumn("end", add_seconds("start", MINUTE))
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "bad_rows", *rules)]
    most_violated_rule = coalesce(
        *[when(col(rule) == greatest(*rules), rule) for rule in rules]
    )
    return merge_spans(incident_minutes, [], totals).select(
        col("start").alias("incident_start"),
        col("end").alias("incident_end"),
        "row_count",
        "bad_rows",
        most_violated_rule.alias("main_reason"),
    )


def find_unlisted_symbols(bronze: DataFrame, listed: DataFrame) -> DataFrame:
    """Count rows per unlisted symbol, with any `listed_symbol` it matches after normalizing case, padding and width."""
    by_symbol = bronze.filter(col("symbol").isNotNull()).groupBy("symbol")
    stats = by_symbol.agg(
        count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    normalized_symbol = upper(
        regexp_replace(translate("symbol", _FULL_WIDTH, _ASCII), _PADDING, "")
    )
    unlisted = lookup_join(stats, listed, ["symbol"], "left_anti").withColumn(
        "tidied", normalized_symbol
    )
    lookup = listed.select(
        col("symbol").alias("tidied"), col("symbol").alias("listed_symbol")
    )
    return lookup_join(unlisted, lookup, ["tidied"], "left").select(
        "symbol", "listed_symbol", *stats.columns[1:]
    )
