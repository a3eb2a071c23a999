"""Exports for downstream systems and users: candle records, plus dead-letter storage and replay."""

from pyspark.sql import DataFrame

from wickwork.functions.records import format_candle_line, format_candle_json
from wickwork.functions.times import window_label
from wickwork.operators.candles import candles
from wickwork.operators.encoding import encode_repaired
from wickwork.operators.payloads import dead_letters
from wickwork.operators.repairs import with_repairs
from wickwork.operators.ticks import is_priced, usable_ticks
from wickwork.schemas import LOG_ORDER, MESSAGE_POSITION, SYMBOL_MINUTE
from wickwork.sources.files import Location, write_lines_if_absent
from wickwork.sources.scratch import materialize
from wickwork.sources.tables import AppendTable
from wickwork.sources.topics import Topic


def export_candle_records(bronze: DataFrame, path: str) -> DataFrame:
    """Write historical minute candles to a new directory as JSON Lines, in the live alert job's format.

    Returns each candle's record together with its log line.
    """
    if Location(bronze.sparkSession, path).exists():
        raise FileExistsError(path)
    minute_candles = candles(usable_ticks(bronze.filter(is_priced())), order=LOG_ORDER)
    records = minute_candles.withColumn(
        "window_label", window_label("window_start")
    ).select(
        *SYMBOL_MINUTE,
        format_candle_json().alias("record_json"),
        format_candle_line().alias("log_line")
    )
    records = materialize(records, "records")
    write_lines_if_absent(records.select("record_json"), path)
    return records


def store_dead_letters(messages: DataFrame, table: AppendTable) -> DataFrame:
    """Append new malformed messages to the dead-letter table, preserving their raw bytes, and return the table."""
    malformed = dead_letters(messages)
    table.append(_filter_new_messages(malformed, table))
    return table.read(malformed.schema)


def replay_dead_letters(
    messages: DataFrame, topic: Topic, replay_log: AppendTable, dlq: AppendTable
) -> DataFrame:
    """Republish repairable malformed messages as valid ticks, and return all messages replayed so far.

    `replay_log` records each message with its repairs, so a rerun doesn't resend it. Unrepairable messages
    go to the dead-letter table `dlq` with their raw bytes preserved.
    """
    malformed = dead_letters(messages)
    results = materialize(with_repairs(malformed), "repairs")
    dlq.append(
        _filter_new_messages(
            results.filter("repairs IS NULL").select(*malformed.columns), dlq
        )
    )
    repaired = results.filter("repairs IS NOT NULL").select(
        *MESSAGE_POSITION, *results.drop(*malformed.columns).columns
    )
    pending = _filter_new_messages(repaired, replay_log)
    topic.send(encode_repaired(pending))
    replay_log.append(pending)
    return replay_log.read(repaired.schema)


def _filter_new_messages(messages: DataFrame, table: AppendTable) -> DataFrame:
    return messages.join(
        table.read(messages.schema), list(MESSAGE_POSITION), "left_anti"
    )
