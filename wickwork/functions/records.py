"""Log line and JSON output formats for ticks and candles."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_json, when

# Downstream log searches depend on these templates and prefixes. Template placeholders are column names.
TICK_LINE = (
    "Processing: {symbol} @ ${price} | volume = {volume} | event_id = {event_id}"
)
CANDLE_LINE = (
    " | {symbol} | Window: {window_label} | O:{open} H:{high} L:{low} C:{close}"
    " | Avg:{avg_price} | Vol:{volume} | Spread:{spread_pct}%"
)
ALERT_PREFIX = "🚨 ALERT"
CANDLE_PREFIX = "📊 CANDLE"

_CANDLE_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "avg_price",
    "volume",
    "tick_count",
    "spread_pct",
    "alert",
)


def _render_template(template: str) -> Column:
    """Render a template with column values. Unlike `format_string`, this avoids reparsing it for every row."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(coalesce(col(column).cast("string"), lit("null")))
    return concat(*parts)


def format_tick_line() -> Column:
    """Format a processed tick as a log line."""
    return _render_template(TICK_LINE)


def format_candle_json() -> Column:
    """Serialize a labelled candle as a JSON object with eleven fields."""
    return to_json(
        struct("symbol", col("window_label").alias("window"), *_CANDLE_VALUE_COLUMNS)
    )


def format_candle_line() -> Column:
    """Format a labelled candle as a log line with the alert or candle prefix."""
    return concat(
        when(col("alert"), ALERT_PREFIX).otherwise(CANDLE_PREFIX),
        _render_template(CANDLE_LINE),
    )
