"""Subcommands of `python -m wickwork`. Each function's parameters define its CLI options."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from wickwork.functions.prices import ALERT_THRESHOLD_PCT
from wickwork.jobs import bronze as bronze_jobs
from wickwork.jobs import silver as silver_jobs
from wickwork.jobs.event_counts import distinct_event_counts, update_event_sketches
from wickwork.jobs.exports import (
    export_candle_records,
    replay_dead_letters,
    store_dead_letters,
)
from wickwork.jobs.gates import enforce_checks, promote_batches, quarantine_rows
from wickwork.jobs.gold import (
    build_daily_candles,
    load_minute_candles,
    refresh_daily_candles,
)
from wickwork.jobs.group_starts import store_start_offsets
from wickwork.jobs.history import EventHistory
from wickwork.jobs.publish import publish_quotes
from wickwork.operators.lateness import WATERMARK_SECONDS
from wickwork.operators.profiling import HEAD_ROWS
from wickwork.operators.suite import ROW_COUNT_RANGE, bronze_checks
from wickwork.plans import all_queries
from wickwork.sources.files import write_parquet
from wickwork.sources.symbols import read_symbols
from wickwork.sources.tables import AppendTable, VersionedTable, open_bronze, read_table
from wickwork.sources.topics import Topic
from wickwork.streaming import consumers, live_tables, windows
from wickwork.streaming.alerts import run_price_alerts, run_spike_alerts
from wickwork.streaming.dedup import run_tick_deduplication
from wickwork.streaming.flow import run_medallion_pipeline
from wickwork.streaming.guarded import (
    MAX_CLOCK_SKEW_SECONDS,
    GuardedAlerts,
    diverting_future_ticks,
)
from wickwork.streaming.ingest import ingest_bronze
from wickwork.streaming.recovery import recover_bronze
from wickwork.streaming.runner import StreamRun

# Stateful operators available to the `stream` command, which appends their output to a directory.
STREAM_OPERATORS = {
    "sliding-alerts": windows.sliding_alerts,
    "silences": windows.silences,
    "unique-ticks": windows.unique_ticks,
    "deduplicated-candles": windows.deduplicated_candles,
    "session-candles": windows.session_candles,
    "hourly-candles": windows.hourly_candles,
}


def publish(spark: SparkSession, quotes: str, topic: Topic) -> None:
    """Publish feed quotes as JSON ticks keyed by symbol. On a stop signal, finish sending pending messages."""
    publish_quotes(read_table(spark, quotes), topic)


def consume(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    group: str = consumers.DEFAULT_GROUP,
) -> None:
    """Process each event in the topic exactly once, record duplicates, then commit offsets."""
    consumers.consume_events(spark, topic, output, run, group)


def resume(
    spark: SparkSession,
    topic: Topic,
    commits: str,
    output: str,
    run: StreamRun,
    group: str = consumers.DEFAULT_GROUP,
) -> None:
    """Store a consumer group's unread messages and commit its new offsets."""
    consumers.resume_consumer_group(
        spark, topic, AppendTable(spark, commits), output, run, group
    )


def ingest(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    run: StreamRun,
    delta: bool = False,
    after_stored: bool = False,
) -> None:
    """Parse every message in the topic and append it to the bronze table with lineage columns."""
    ingest_bronze(spark, topic, bronze, run, delta=delta, after_stored=after_stored)


def alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: int = WATERMARK_SECONDS,
    threshold: float = ALERT_THRESHOLD_PCT,
    record_time: bool = False,
    notify: Topic | None = None,
    future: str | None = None,
) -> None:
    """Aggregate the topic into one-minute candles and flag those whose price spread exceeds the threshold."""
    with diverting_future_ticks(spark, topic, run, future) as filtered_topic:
        run_price_alerts(
            spark, filtered_topic, output, run, delay, threshold, record_time, notify
        )


def guarded_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: int = WATERMARK_SECONDS,
    lead: int = MAX_CLOCK_SKEW_SECONDS,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> None:
    """Maintain the `candles`, `future` and `late` output tables, which together account for every tick."""
    GuardedAlerts(spark, output, delay, lead, threshold).run(topic, run)


def spikes(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: int = WATERMARK_SECONDS,
    future: str | None = None,
) -> None:
    """Append streaming ticks priced more than 3 percent above the mean of their one-minute window."""
    with diverting_future_ticks(spark, topic, run, future) as filtered_topic:
        run_spike_alerts(spark, filtered_topic, output, run, delay)


def dedup(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: int = WATERMARK_SECONDS,
    future: str | None = None,
) -> None:
    """Deduplicate ticks by event ID within the watermark delay and append them to the `ticks` output table."""
    with diverting_future_ticks(spark, topic, run, future) as filtered_topic:
        run_tick_deduplication(spark, filtered_topic, output, run, delay)


def stream(
    spark: SparkSession,
    operator: str,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: int = WATERMARK_SECONDS,
    future: str | None = None,
) -> None:
    """Apply the selected stateful operator to the topic and append the results to a Parquet directory."""
    with diverting_future_ticks(spark, topic, run, future) as filtered_topic:
        run.append(
            STREAM_OPERATORS[operator](filtered_topic.stream(spark), delay), output
        )


def live_prices(spark: SparkSession, topic: Topic, output: str, run: StreamRun) -> None:
    """Maintain a table of the latest price per symbol."""
    live_tables.run_latest_prices(spark, topic, output, run)


def live_quality(
    spark: SparkSession, topic: Topic, symbols: str, output: str, run: StreamRun
) -> None:
    """Maintain a table of rule violations per minute."""
    live_tables.run_quality_metrics(
        spark, topic, read_symbols(spark, symbols), output, run
    )


def live_candles(spark: SparkSession, bronze: str, output: str, run: StreamRun) -> None:
    """Stream from the bronze table and update each symbol's running daily candle."""
    live_tables.run_daily_candles(spark, bronze, output, run)


def inspect(spark: SparkSession, bronze: str, rows: int = HEAD_ROWS) -> None:
    """Show the bronze table's schema, first rows and row count."""
    bronze_jobs.inspect(read_table(spark, bronze), rows).show(rows, truncate=False)


def gate(
    spark: SparkSession,
    bronze: str,
    symbols: str,
    silver: str | None = None,
    max_rows: int = ROW_COUNT_RANGE[1],
) -> None:
    """Run the twenty bronze quality checks. Exit with 1 if any fails; otherwise build silver if --silver is set."""
    bronze_df = read_table(spark, bronze)
    allowed_symbols = read_symbols(spark, symbols)
    row_count_range = (ROW_COUNT_RANGE[0], max_rows)
    if silver is None:
        enforce_checks(bronze_df, bronze_checks(allowed_symbols, row_count_range))
    else:
        silver_jobs.promote_to_silver(
            bronze_df, allowed_symbols, silver, row_count_range
        )


def gate_batches(spark: SparkSession, bronze: str, symbols: str, output: str) -> None:
    """Validate each new ingestion batch and append to the `verdicts` and `promoted` output tables."""
    promoted_table = AppendTable(spark, f"{output}/promoted")
    verdicts_table = AppendTable(spark, f"{output}/verdicts")
    promote_batches(
        read_table(spark, bronze),
        read_symbols(spark, symbols),
        promoted_table,
        verdicts_table,
    )


def quarantine(spark: SparkSession, bronze: str, symbols: str, output: str) -> None:
    """Split bronze into the `quarantine` (with failure reasons) and `passing` output tables."""
    quarantine_table = VersionedTable(spark, f"{output}/quarantine")
    passing_table = VersionedTable(spark, f"{output}/passing")
    quarantine_rows(
        read_table(spark, bronze),
        read_symbols(spark, symbols),
        quarantine_table,
        passing_table,
    )


def dead_letters(spark: SparkSession, topic: Topic, output: str) -> None:
    """Write malformed messages to a dead-letter table with the failure reason and raw payload."""
    store_dead_letters(topic.read(spark), AppendTable(spark, output))


def replay(spark: SparkSession, topic: Topic, target: Topic, output: str) -> None:
    """Publish repairable malformed messages anew; keep the tables `replayed` and `dead-letters` under the output."""
    tables = AppendTable(spark, f"{output}/replayed"), AppendTable(
        spark, f"{output}/dead-letters"
    )
    replay_dead_letters(topic.read(spark), target, *tables)


def start_offsets(spark: SparkSession, topic: Topic, commits: str, output: str) -> None:
    """Store each consumer group's start offsets as `startingOffsets` JSON for Spark's Kafka source."""
    store_start_offsets(
        read_table(spark, commits), topic.read(spark), VersionedTable(spark, output)
    )


def catch_up(spark: SparkSession, topic: Topic, bronze: str) -> None:
    """Append the messages missing from bronze after checkpoint loss."""
    bronze_jobs.catch_up(topic.read(spark), open_bronze(spark, bronze))


def backfill(spark: SparkSession, delivery: str, bronze: str, rejected: str) -> None:
    """Cast backfill data with drifted types to the bronze schema and append the events missing from bronze."""
    bronze_jobs.merge_backfill(
        read_table(spark, delivery),
        open_bronze(spark, bronze),
        AppendTable(spark, rejected),
    )


def recover(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    delivery: str,
    rejected: str,
    run: StreamRun,
) -> None:
    """Recover from checkpoint loss: fill offset gaps in bronze, ingest later messages and merge a backfill."""
    recover_bronze(
        spark,
        topic,
        bronze,
        run,
        read_table(spark, delivery),
        AppendTable(spark, rejected),
    )


def compact(spark: SparkSession, bronze: str, output: str) -> None:
    """Write a compacted copy of bronze, partitioned by event date."""
    bronze_jobs.compact(read_table(spark, bronze), output)


def build_silver(spark: SparkSession, bronze: str, symbols: str, silver: str) -> None:
    """Overwrite the silver table with valid, deduplicated ticks from bronze."""
    silver_jobs.build_silver(
        read_table(spark, bronze), read_symbols(spark, symbols), silver
    )


def merge_silver(
    spark: SparkSession, bronze: str, topic: Topic, symbols: str, output: str
) -> None:
    """Maintain an insert-only silver table: initialize it from bronze, then merge new events from the topic."""
    allowed_symbols = read_symbols(spark, symbols)
    history = EventHistory(spark, output)
    silver_jobs.initialize_history(read_table(spark, bronze), allowed_symbols, history)
    silver_jobs.merge_messages(topic.read(spark), allowed_symbols, history)


def build_gold(
    spark: SparkSession, silver: str, output: str, dates: Sequence[date] | None = None
) -> None:
    """Build daily candles from any silver table, optionally limited to the given dates."""
    build_daily_candles(read_table(spark, silver), output, dates)


def refresh_gold(spark: SparkSession, silver: str, output: str) -> None:
    """Revise the daily candles that have new ticks in the silver table of `merge-silver` or `flow`."""
    refresh_daily_candles(EventHistory(spark, silver), output)


def load_candles(spark: SparkSession, bronze: str, output: str) -> None:
    """Incrementally load minute candles, updating those affected by late-arriving ticks."""
    load_minute_candles(read_table(spark, bronze), output)


def export_candles(spark: SparkSession, bronze: str, output: str) -> None:
    """Export historical minute candles to a new directory as JSON Lines."""
    export_candle_records(read_table(spark, bronze), output)


def count_events(
    spark: SparkSession, bronze: str, output: str, rows: int = HEAD_ROWS
) -> None:
    """Update the stored sketch for each ingestion date and show the latest approximate distinct event counts."""
    sketches = update_event_sketches(
        read_table(spark, bronze), VersionedTable(spark, output)
    )
    distinct_event_counts(sketches).orderBy("ingestion_date", ascending=False).show(
        rows
    )


def flow(
    spark: SparkSession, topic: Topic, symbols: str, output: str, run: StreamRun
) -> None:
    """Run the medallion pipeline into the `bronze`, `quarantine`, validated `silver` and `gold` output tables."""
    run_medallion_pipeline(spark, topic, read_symbols(spark, symbols), output, run)


def obsolete(spark: SparkSession, table: str) -> None:
    """List the superseded directories of a versioned table, which a retention job can delete."""
    for folder in VersionedTable(spark, table).obsolete_folders():
        print(folder)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    rows: int = HEAD_ROWS,
) -> None:
    """Run a named query and show its first rows, or write the full result to a new Parquet directory."""
    result = all_queries()[name](spark, data)
    if output is None:
        result.show(rows, truncate=False)
    else:
        write_parquet(result, output)


COMMANDS = (
    publish,
    consume,
    resume,
    ingest,
    alerts,
    guarded_alerts,
    spikes,
    dedup,
    stream,
    live_prices,
    live_quality,
    live_candles,
    inspect,
    gate,
    gate_batches,
    quarantine,
    dead_letters,
    replay,
    start_offsets,
    catch_up,
    backfill,
    recover,
    compact,
    build_silver,
    merge_silver,
    build_gold,
    refresh_gold,
    load_candles,
    export_candles,
    count_events,
    flow,
    obsolete,
    query,
)
