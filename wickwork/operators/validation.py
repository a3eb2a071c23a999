"""Row-level and batch-level tick validation, and data quality metrics over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wickwork.functions.rules import in_range, matched_condition_names, violations
from wickwork.functions.times import DAY, HOUR, MINUTE, floor_time
from wickwork.operators.payloads import PAYLOAD_FIELDS, decode_payloads
from wickwork.operators.ticks import with_listed_flag
from wickwork.schemas import MESSAGE_POSITION

# Inclusive bounds from the publisher's data contract. They are stricter than the silver validation rules.
EXPECTED_PRICE_RANGE = (100, 500)
EXPECTED_VOLUME_RANGE = (100, 10_000)

# Maps each rule to the streaming metric that counts its violations.
RULE_METRICS = {
    "symbol_null": "null_symbol",
    "price_null": "null_price",
    "volume_null": "null_volume",
    "event_id_null": "null_event_id",
    "price_range": "bad_price",
    "volume_range": "bad_volume",
    "symbol_unlisted": "unlisted_symbol",
}


def with_failure_reasons(bronze: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the rules a row violates (empty for valid rows)."""
    return with_listed_flag(bronze, listed_symbols).select(
        *bronze.columns, matched_condition_names(violations()).alias("reasons")
    )


def validate_batches(bronze: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Validate each ingestion batch independently. Any violation or duplicate event ID blocks its promotion."""
    rules = violations()
    events = (
        with_listed_flag(bronze, listed_symbols)
        .groupBy("ingestion_timestamp", "event_id")
        .agg(
            count("*").alias("rows"),
            *[bool_or(violated).alias(name) for name, violated in rules.items()],
        )
    )
    failures = {name: bool_or(name) for name in rules}
    failures["event_id_repeated"] = bool_or(
        col("event_id").isNotNull() & (col("rows") > 1)
    )
    return (
        events.groupBy("ingestion_timestamp")
        .agg(
            F.sum("rows").alias("row_count"),
            matched_condition_names(failures).alias("failed_checks"),
        )
        .withColumn("promoted", col("failed_checks") == "")
    )


def hourly_error_rates(bronze: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Compute the error rate per Kafka partition and ingestion hour, with the preceding 24 hours as a baseline."""
    hourly_counts = (
        with_listed_flag(bronze, listed_symbols)
        .groupBy(
            "kafka_partition",
            floor_time("ingestion_timestamp", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(greatest(*violations().values())).alias("bad_rows"),
        )
    )
    baseline_window = (
        Window.partitionBy("kafka_partition")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-DAY, -1)
    )
    return hourly_counts.withColumns(
        {
            "bad_share": col("bad_rows") / col("row_count"),
            "baseline_share": F.sum("bad_rows").over(baseline_window)
            / F.sum("row_count").over(baseline_window),
        }
    )


def minute_quality_metrics(messages: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Count messages and violations of each rule per minute of record time."""
    violation_counts = [
        count_if(violated).alias(RULE_METRICS[rule])
        for rule, violated in violations().items()
    ]
    return (
        with_listed_flag(decode_payloads(messages), listed_symbols)
        .groupBy(floor_time("msg_timestamp", MINUTE).alias("minute_start"))
        .agg(count("*").alias("message_count"), *violation_counts)
    )


def _publisher_contract_rules() -> dict[str, Column]:
    """Return the publisher's per-message contract checks. A check is null when a field it needs is missing."""
    symbol = col("symbol")
    return {
        "is_object": col("is_object"),
        "fields_present": least(*[col(name).isNotNull() for name in PAYLOAD_FIELDS]),
        "key_matches": when(
            symbol.isNotNull(), col("msg_key").eqNullSafe(symbol.cast("binary"))
        ),
        "price_range": in_range("price", EXPECTED_PRICE_RANGE),
        "volume_range": in_range("volume", EXPECTED_VOLUME_RANGE),
        "id_prefix": col("event_id").startswith(symbol),
        "symbol_listed": when(symbol.isNotNull(), col("listed")),
    }


def check_publisher_contract(
    messages: DataFrame, listed_symbols: DataFrame
) -> DataFrame:
    """Count checked messages and violations for each of the eight publisher contract rules."""
    rules = _publisher_contract_rules()
    check_cols = [passed.alias(name) for name, passed in rules.items()]
    results = with_listed_flag(decode_payloads(messages), listed_symbols).select(
        *MESSAGE_POSITION, "event_id", *check_cols
    )
    distinct_results = results.distinct()

    def summarize_rule(
        rule: str, checked_count: Column, violation_count: Column
    ) -> Column:
        counts = (
            zeroifnull(checked_count).alias("checked"),
            zeroifnull(violation_count).alias("violations"),
        )
        return struct(lit(rule).alias("rule_name"), *counts)

    rule_stats = array(
        *[summarize_rule(name, count(name), count_if(~col(name))) for name in rules]
    )
    id_count = col("uses")
    uniqueness_stats = array(
        summarize_rule(
            "id_unique", F.sum(id_count), F.sum(when(id_count > 1, id_count))
        )
    )
    # Exclude null IDs through count() instead of a filter, so that both branches share one parse and shuffle.
    counts_by_id = distinct_results.groupBy("event_id").agg(
        count("event_id").alias("uses")
    )
    return (
        distinct_results.agg(rule_stats.alias("rules"))
        .union(counts_by_id.agg(uniqueness_stats))
        .select(inline("rules"))
    )
