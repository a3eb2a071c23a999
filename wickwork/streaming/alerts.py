"""Streaming alert jobs with custom batch handling for finalized one-minute windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from wickwork.functions.prices import ALERT_THRESHOLD_PCT
from wickwork.functions.records import format_candle_line, format_candle_json
from wickwork.operators.alerts import find_spike_ticks
from wickwork.operators.encoding import encode_alerts
from wickwork.operators.lateness import WATERMARK_SECONDS
from wickwork.sources.files import write_lines_if_absent
from wickwork.sources.tables import AppendTable
from wickwork.sources.topics import Topic
from wickwork.streaming.runner import StreamRun
from wickwork.streaming.windows import alert_candles, buffer_ticks_by_minute


def run_price_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay_seconds: int = WATERMARK_SECONDS,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    by_record_time: bool = False,
    alert_topic: Topic | None = None,
) -> DataFrame:
    """Emit each one-minute candle once, when its window closes, and return all candles written so far.

    Under `output`, writes the `candles` table, one JSON line per candle to `records`, and one line per candle
    to `log`, labelled as an alert or a regular candle. Alerts are also published to `alert_topic`, if given.
    """
    table = AppendTable(spark, f"{output}/candles")

    def write_batch(closed_candles: DataFrame, load_id: str) -> None:
        table.append(closed_candles, load_id)
        write_lines_if_absent(
            closed_candles.select(format_candle_json()),
            f"{output}/records/load={load_id}",
        )
        write_lines_if_absent(
            closed_candles.select(format_candle_line()), f"{output}/log/load={load_id}"
        )
        if alert_topic is not None:
            alert_topic.send(encode_alerts(closed_candles))

    candles = alert_candles(
        topic.stream(spark), delay_seconds, threshold_pct, by_record_time
    )
    run.for_each_output(candles, write_batch)
    return table.read(candles.schema)


def run_spike_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """As each one-minute window closes, append ticks priced far above its mean to a table. Return the table."""
    table = AppendTable(spark, output)
    ticks = buffer_ticks_by_minute(topic.stream(spark), delay_seconds)
    run.for_each_output(
        ticks, lambda batch, load_id: table.append(find_spike_ticks(batch), load_id)
    )
    return table.read(
        StructType([*ticks.schema, StructField("window_avg", DoubleType())])
    )
