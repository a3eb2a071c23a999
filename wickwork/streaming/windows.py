"""Stateful operators that transform a message stream into a stream of finalized rows.

Each allows `delay_seconds` of event time for out-of-order ticks, emits a row once when its window
closes, and drops ticks that arrive later. Spark maintains one watermark for the whole topic and
advances it between batches, so choose a delay that also covers event-time skew between partitions.

State is held in aggregations, which pre-aggregate rows before the shuffle, so a hot symbol or a burst
of duplicates doesn't overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    make_interval,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from wickwork.functions.prices import ALERT_THRESHOLD_PCT
from wickwork.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    window_label,
)
from wickwork.operators.candles import (
    OHLC,
    OHLCV,
    avg_price,
    merged_ohlcv,
    ohlcv,
    price_range,
    tick_count,
    with_alert,
)
from wickwork.operators.lateness import WATERMARK_SECONDS
from wickwork.operators.sessions import SESSION_GAP_SECONDS
from wickwork.operators.ticks import is_priced, is_usable, message_ticks
from wickwork.schemas import MESSAGE_POSITION, MESSAGE_TIME_ORDER

SILENCE_SECONDS = 5 * MINUTE
SLIDE_SECONDS = 10

# Spark's watermark starts at 1970, so event times are shifted forward internally by enough to put year 1 after that.
_EVENT_TIME_SHIFT_SECONDS = 720_000 * DAY
# The years 1900 to 2170 in epoch microseconds: the span that still fits in 64 bits when scaled by 1,000.
_PRECISE_TIME_RANGE_MICROS = (
    -25_567 * DAY * MICROS_PER_SECOND,
    73_049 * DAY * MICROS_PER_SECOND,
)


def _get_watermarked_ticks(
    messages: DataFrame,
    condition: Column,
    delay_seconds: int,
    by_record_time: bool = False,
) -> DataFrame:
    ticks = message_ticks(messages, condition)
    return _with_shifted_watermark(
        ticks, "msg_timestamp" if by_record_time else "event_time", delay_seconds
    )


def _with_shifted_watermark(
    ticks: DataFrame, time_col: str, delay_seconds: int
) -> DataFrame:
    shifted = ticks.withColumn(
        "event_time", add_seconds(time_col, _EVENT_TIME_SHIFT_SECONDS)
    )
    return shifted.withWatermark("event_time", f"{delay_seconds} seconds")


def _unshift_time(time_col: str) -> Column:
    return add_seconds(time_col, -_EVENT_TIME_SHIFT_SECONDS)


def _minute_window() -> Column:
    return window("event_time", "1 minute")


def _window_start(name: str = "window_start") -> Column:
    return _unshift_time("window.start").alias(name)


def alert_candles(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    by_record_time: bool = False,
) -> DataFrame:
    """Build one-minute candles, taking open and close in arrival order, and flag spreads that breach the threshold.

    `by_record_time` windows on the message timestamp instead of event time, for feeds with unreliable clocks.
    """
    ticks = _get_watermarked_ticks(messages, is_usable(), delay_seconds, by_record_time)
    candles = ticks.groupBy(_minute_window(), "symbol").agg(
        *ohlcv(MESSAGE_POSITION), avg_price()
    )
    label = window_label("window.start").alias("window_label")
    labelled = candles.select(
        "symbol", _window_start(), label, *OHLC, "avg_price", "volume", "tick_count"
    )
    return with_alert(labelled, threshold_pct)


def sliding_alerts(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return alerts for sliding one-minute windows, which catch price moves that span a minute boundary."""
    windows = (
        _get_watermarked_ticks(messages, is_usable(), delay_seconds)
        .groupBy(window("event_time", "1 minute", f"{SLIDE_SECONDS} seconds"), "symbol")
        .agg(*price_range(), tick_count())
    )
    alerts = with_alert(windows, threshold_pct).filter("alert")
    return alerts.select(
        "symbol", _window_start(), "high", "low", "tick_count", "spread_pct"
    )


def hourly_candles(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Roll up one-minute candles into hourly candles, counting the minutes that triggered an alert."""
    ticks = _get_watermarked_ticks(messages, is_usable(), delay_seconds)
    minute_candles = with_alert(
        ticks.groupBy(_minute_window(), "symbol").agg(*ohlcv(MESSAGE_TIME_ORDER))
    )
    hour_candles = (
        minute_candles.withColumn("minute", _window_start())
        .groupBy(window("window", "1 hour"), "symbol")
        .agg(
            *merged_ohlcv("minute", "minute"),
            count("*").cast("int").alias("minute_count"),
            count_if("alert").cast("int").alias("alert_minutes"),
        )
    )
    return hour_candles.select(
        "symbol", _window_start("hour_start"), *OHLCV, "minute_count", "alert_minutes"
    )


def get_ticks_with_event_id(messages: DataFrame) -> DataFrame:
    """Return the usable ticks that have a non-null event ID."""
    ticks = message_ticks(messages, is_usable() & col("event_id").isNotNull())
    return ticks.select("event_id", "symbol", "price", "volume", "event_time")


def unique_ticks(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Deduplicate ticks by event ID within the watermark delay. Ticks without an ID are dropped.

    This is the only operator here that shuffles all duplicates of a row to one task. For heavily duplicated
    input, use the `wickwork.streaming.dedup.run_tick_deduplication` job.
    """
    ticks = _with_shifted_watermark(
        get_ticks_with_event_id(messages), "event_time", delay_seconds
    )
    return ticks.dropDuplicatesWithinWatermark(["event_id"]).withColumn(
        "event_time", _unshift_time("event_time")
    )


def deduplicated_candles(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Build one-minute candles from the first tick of each event. Ticks without an event ID are all included."""
    fallback_keys = [
        when(col("event_id").isNull(), col(name)) for name in MESSAGE_POSITION
    ]
    tick = struct(
        *MESSAGE_POSITION, unix_micros("event_time").alias("micros"), "price", "volume"
    )
    events = (
        _get_watermarked_ticks(messages, is_usable(), delay_seconds)
        .groupBy("event_id", _minute_window(), "symbol", *fallback_keys)
        .agg(F.min(tick).alias("first"))
        .select("window", "symbol", "first.*")
    )
    candles = events.groupBy("window", "symbol").agg(
        *ohlcv(("micros", *MESSAGE_POSITION)), avg_price()
    )
    return candles.select("symbol", _window_start(), *OHLCV, "avg_price")


def buffer_ticks_by_minute(
    messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Buffer ticks with a valid price until their one-minute window closes, then emit them together, once each."""
    return (
        _get_watermarked_ticks(messages, is_priced(), delay_seconds)
        .groupBy(*MESSAGE_POSITION, "symbol", _minute_window())
        .agg(F.max("price").alias("price"))
        .select(*MESSAGE_POSITION, "symbol", _window_start(), "price")
    )


def session_candles(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Emit one candle per session window, once the symbol has been inactive for more than `gap_seconds`."""
    session_bounds = (
        _unshift_time(f"session_window.{bound}").alias(f"session_{bound}")
        for bound in ("start", "end")
    )
    return (
        _get_watermarked_ticks(messages, is_usable(), delay_seconds)
        .groupBy("symbol", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(*ohlcv(MESSAGE_TIME_ORDER))
        .select("symbol", *session_bounds, *OHLCV)
    )


def silences(
    messages: DataFrame,
    delay_seconds: int = WATERMARK_SECONDS,
    silence_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Emit an alert whenever a symbol has no ticks for longer than `silence_seconds`, even if it never resumes.

    Inactivity is detected as the end of a session window, and reported once other ticks are more than the delay
    past it. Watermarks have millisecond precision, so sessions use a scaled timestamp that maps each microsecond
    from 1900 to 2170 to a distinct millisecond. Inactivity outside that range is still detected, but while the
    latest tick is also outside it, the effective delay is 1,000 times as long.
    """

    def to_scaled_micros(time_col: Column | str) -> Column:
        micros = unix_micros(time_col)
        micros_into_range = (
            least(
                greatest(micros, lit(_PRECISE_TIME_RANGE_MICROS[0])),
                lit(_PRECISE_TIME_RANGE_MICROS[1]),
            )
            - _PRECISE_TIME_RANGE_MICROS[0]
        )
        return (
            micros
            + _EVENT_TIME_SHIFT_SECONDS * MICROS_PER_SECOND
            + 999 * micros_into_range
        )

    scaled_gap = to_scaled_micros(
        add_seconds("event_time", silence_seconds)
    ) - to_scaled_micros("event_time")
    last_tick_time = F.max("event_time")
    return (
        message_ticks(messages, col("symbol").isNotNull())
        .withColumns(
            {
                "fine_clock": timestamp_micros(to_scaled_micros("event_time")),
                "gap_seconds": scaled_gap.cast("decimal(18,0)") / MICROS_PER_SECOND,
            }
        )
        .withWatermark(
            "fine_clock", f"{delay_seconds * MICROS_PER_SECOND + 1} milliseconds"
        )
        .groupBy(
            "symbol",
            session_window("fine_clock", make_interval(secs=col("gap_seconds"))),
        )
        .agg(
            last_tick_time.alias("last_tick_time"),
            add_seconds(last_tick_time, silence_seconds).alias("alert_time"),
        )
        .drop("session_window")
    )
