"""A full set of synthetic, deliberately corrupted input tables.

Edge cases that are rare in real data are common here: tied timestamps, means on half a cent, spreads at the alert
threshold, bursts across midnight, skew towards one symbol, heavy duplication and every kind of invalid value.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DAY,
    make_arrow_table,
    at,
    make_bronze_row,
    make_message,
    tick,
)
from wickwork.schemas import BRONZE_SCHEMA, COMMIT_SCHEMA, MESSAGE_SCHEMA

TRADED_SYMBOLS = ("AAA", "AAA.B", "BBB", "CCC", "FLAT")

_SECONDS_TO_MIDNIGHT = 9 * 3_600
_PRICES = (
    100.0,
    100.01,
    100.02,
    100.005,
    101.5,
    103.0,
    103.004,
    103.005,
    103.01,
    106.09,
    106.1,
    99.12345678901234,
)
_INVALID_VALUES = {
    "symbol": (None, "", "aaa", " BBB ", "ＡＡＡ", "ZZZ", 'É"\\'),
    "price": (None, math.nan, math.inf, 0.0, -5.255, 0.99, 1.0, 10_000.0, 10_000.01),
    "volume": (None, -1, 0, 60_000, 1_000_000, 1_000_001, 2**31 - 1),
    "timestamp": (
        None,
        "",
        "soon",
        "2025-02-30T10:00:00Z",
        "2025-03-04 15:00:30",
        "2025-03-05T05:29:59.5+05:30",
    ),
    "event_id": (None, "", "shared", "Shared", "x-99999999999999999999"),
}
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"hello",
    b'{"symbol": "AAA", "pri',
    b"[1]",
    b"\xff\xfe",
    b"{}",
    b'{"a": {"b": [true]}}',
)


def _generate_tick_times(rng: random.Random) -> list[tuple[str, float]]:
    """Generate half-hourly tick times per symbol for one day, plus bursts with gaps on both sides of the thresholds."""
    times = [
        (symbol, 1_800 * period + 7)
        for period in range(-24, 24)
        for symbol in TRADED_SYMBOLS
    ]
    for seconds in (
        -DAY,
        0,
        _SECONDS_TO_MIDNIGHT - 200,
        _SECONDS_TO_MIDNIGHT + DAY - 200,
    ):
        for _ in range(200):
            seconds += rng.choices(
                (0, 0.000001, 1, 10, 30, 30.000001, 300), (40, 10, 40, 6, 2, 1, 0.5)
            )[0]
            times.append((rng.choices(TRADED_SYMBOLS, (12, 2, 2, 1, 1))[0], seconds))
    return sorted(
        times,
        key=lambda entry: entry[1]
        + rng.choices((0, 15, 70, 4_000, DAY), (85, 5, 5, 3, 2))[0],
    )


def _log(rng: random.Random) -> list[tuple[int, int, float, dict]]:
    """Generate a (partition, offset, arrival time, payload) entry for each tick."""
    entries = []
    offsets = {0: 0, 1: 2**32 - 40, 7: 2**20 - 30}
    arrival_time = -math.inf
    for symbol, seconds in _generate_tick_times(rng):
        trend = (
            100 + int(seconds // 1_800) * 7 % 11
            if seconds % 1_800 == 7 and symbol != "CCC"
            else None
        )
        price = (
            200.0
            if symbol == "FLAT"
            else trend + rng.randrange(100) / 100 if trend else rng.choice(_PRICES)
        )
        payload = tick(seconds, price, symbol=symbol, volume=rng.randrange(100, 9_000))
        payload["event_id"] = f"{payload['event_id'][:-2]}{rng.randrange(40):02d}"
        payload |= {
            name: rng.choice(values)
            for name, values in _INVALID_VALUES.items()
            if rng.random() < 0.05
        }
        if entries and rng.random() < 0.05:
            payload = rng.choice(entries)[-1]
        partition = rng.choices(list(offsets), (6, 2, 1))[0]
        arrival_time = max(arrival_time, seconds)
        offsets[partition] += rng.choices((1, 2, 64, 130), (92, 4, 2, 2))[0]
        entries.append((partition, offsets[partition], arrival_time, payload))
    return entries


def _generate_bronze_rows(rng: random.Random, log: list) -> list[dict]:
    rows = [
        make_bronze_row(offset, payload, partition, arrival_time // 10 * 10 + 10)
        for partition, offset, arrival_time, payload in log[:-60]
        if rng.random() > 0.03
    ]
    replays = [
        row | {"ingestion_timestamp": at(2 * DAY)} for row in rng.sample(rows, 40)
    ]
    conflicting_replays = [row | {"price": 102.0} for row in replays[:10]]
    bulk_duplicates = [make_bronze_row(5, tick(20, 101.0), partition=3)] * 400
    return (
        rows
        + conflicting_replays
        + replays[10:]
        + rng.sample(rows, 30)
        + bulk_duplicates
    )


def _generate_messages(rng: random.Random, log: list) -> list[dict]:
    schema_drifts = (
        {"price": "101.5"},
        {"price": 101},
        {"volume": 1.5},
        {"volume": 2**31},
        {"symbol": 7},
        {"note": [1]},
    )
    rows = []
    for partition, offset, arrival_time, payload in log[150:]:
        variants = (
            payload,
            payload | rng.choice(schema_drifts),
            rng.choice(_MALFORMED_PAYLOADS),
        )
        rows.append(
            make_message(
                offset, rng.choices(variants, (90, 5, 5))[0], partition, arrival_time
            )
        )
    return (
        rows
        + rng.sample(rows, 30)
        + [make_message(9, tick(20, 106.0), partition=4)] * 400
    )


def _generate_fragments(rng: random.Random) -> list[dict]:
    rows = []
    for fragment_id in range(300):
        prices = rng.choices((*_PRICES, 0.0), k=rng.randrange(4))
        rows.append(
            {
                "fragment_id": fragment_id,
                "symbol": rng.choice(("AAA", "aaa", "BBB")),
                "window_start": at(
                    rng.choice((0, _SECONDS_TO_MIDNIGHT - 3 * DAY))
                    + 60 * rng.randrange(-12, 12)
                ),
                "open_price": prices[0] if prices else None,
                "high_price": max(prices, default=-math.inf),
                "low_price": min(prices, default=math.inf),
                "close_price": prices[-1] if prices else None,
                "volume": 100 * len(prices),
                "tick_count": len(prices),
                "sum_price": math.nan if rng.random() < 0.03 else float(sum(prices)),
            }
        )
    return rows + rng.sample(rows, 30)


def _generate_backfill_rows(rng: random.Random, log: list) -> list[dict]:
    prices = (" 12.50 ", "-3", "1,5", "$4", "1e3", ".5", "", None)
    volumes = (1.5, math.nan, 2.0**31, -(2.0**31), None)
    return [
        {
            "symbol": payload["symbol"],
            "price": (
                rng.choice(prices) if rng.random() < 0.3 else str(payload["price"])
            ),
            "volume": rng.choice(volumes) if rng.random() < 0.2 else 100.0,
            "source_timestamp": rng.choice((payload["timestamp"], None)),
            "event_id": payload["event_id"],
            "ingestion_timestamp": at(rng.randrange(2)),
            "loader_note": rng.choice((None, "retry")),
        }
        for *_, payload in rng.choices(log[-120:], k=400)
    ]


def _generate_commits(rng: random.Random, log: list) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "consumer_group": rng.choice(
                ("analytics", "Analytics") if partition != 7 else ("alerts",)
            ),
            "msg_partition": partition,
            "next_offset": None if rng.random() < 0.15 else offset + 1,
            "committed_at": at(commit_id // 3),
        }
        for commit_id, (partition, offset, *_) in enumerate(rng.choices(log, k=300))
    ]


def _to_utc_table(rows: list[dict]) -> pa.Table:
    table = pa.Table.from_pylist(rows)
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write each input table in random row order, split into three files so that multiple tasks read it."""
    rng = random.Random(seed)
    log = _log(rng)
    quotes = [
        {
            "quote_id": quote_id,
            **payload,
            "quoted_at": at(arrival_time) if quote_id % 50 else None,
        }
        for quote_id, (*_, arrival_time, payload) in enumerate(log)
    ]
    tables = {
        "bronze_ticks": make_arrow_table(
            _generate_bronze_rows(rng, log), BRONZE_SCHEMA
        ),
        "tick_messages": make_arrow_table(_generate_messages(rng, log), MESSAGE_SCHEMA),
        "consumer_commits": make_arrow_table(
            _generate_commits(rng, log), COMMIT_SCHEMA
        ),
        "candle_fragments": _to_utc_table(_generate_fragments(rng)),
        "drifted_ticks": _to_utc_table(_generate_backfill_rows(rng, log)),
        "feed_quotes": _to_utc_table(quotes).drop_columns(["timestamp", "event_id"]),
        "listed_symbols": pa.table({"symbol": [*TRADED_SYMBOLS, "IDLE"]}),
    }
    for name, table in tables.items():
        row_order = rng.sample(range(len(table)), len(table))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(row_order[part::3]),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
