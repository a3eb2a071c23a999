"""Tests for column expressions, using Python's datetime and decimal modules as the reference."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.comparison import assert_rows_equal
from wickwork.functions.offsets import count_distinct_offsets, offset_word
from wickwork.functions.prices import mean_price, spread_pct
from wickwork.functions.times import (
    floor_time,
    format_iso,
    parse_iso,
    utc_date,
    window_label,
)

VALID_TIMESTAMPS = {
    "2025-03-04T15:00:01.000123+00:00": datetime(2025, 3, 4, 15, 0, 1, 123),
    "2025-03-04T15:00:01Z": datetime(2025, 3, 4, 15, 0, 1),
    "2025-03-04 15:00:01.5": datetime(2025, 3, 4, 15, 0, 1, 500_000),
    "2025-03-05T00:30:00+09:30": datetime(2025, 3, 4, 15),
    "2024-02-29T19:00:00.25-05:00": datetime(2024, 3, 1, 0, 0, 0, 250_000),
    "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
}
INVALID_TIMESTAMPS = (
    None,
    "",
    "now",
    "2025",
    "1741100401",
    "2025-03-04",
    "04/03/2025 15:00:01",
    "2025-3-4T15:00:01Z",
    "2025-02-29T15:00:01.000000+00:00",
    "2025-03-04T24:00:00Z",
    "2025-03-04T15:00:60Z",
    "2025-03-04T15:00:01.1234567Z",
    "2025-03-04T15:00:01 UTC",
    "2025-03-04T15:00:01Z\n",
    " 2025-03-04T15:00:01Z",
    "0000-01-01T00:00:00Z",
)


def to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_parse_iso_accepts_only_valid_timestamps(spark):
    expected = [
        *VALID_TIMESTAMPS.items(),
        *[(text, None) for text in INVALID_TIMESTAMPS],
    ]
    df = spark.createDataFrame([(text,) for text, _ in expected], "text string")
    assert_rows_equal(df.select("text", parse_iso(col("text"))), expected)


def test_parse_iso_matches_python_on_random_timestamps(spark):
    def reference_parse(text: str) -> datetime | None:
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    rng, texts = random.Random(2), []
    for _ in range(5_000):
        month, day, hour, minute, second = (
            rng.randrange(limit) for limit in (14, 33, 24, 62, 62)
        )
        date_time = f"{rng.randrange(1900, 2101)}-{month:02d}-{day:02d}T{hour:02d}:{minute:02d}:{second:02d}"
        fraction = f".{rng.randrange(10**6):06d}"[: rng.choice((0, 2, 4, 7, 7))]
        texts.append(
            date_time
            + fraction
            + rng.choice(("", "Z", "+00:00", "+00:00", "-00:00", "+14:00", "-03:30"))
        )
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", parse_iso(col("text")))
    assert_rows_equal(parsed_df, [(text, reference_parse(text)) for text in texts])


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    df = spark.createDataFrame(
        [("2025-03-04T23:59:59+00:00",), ("1969-12-31T23:58:59.000001+00:00",)],
        "t string",
    )
    timestamp = parse_iso(col("t"))
    assert_rows_equal(
        df.select(
            format_iso(timestamp) == col("t"),
            utc_date(timestamp),
            window_label(floor_time(timestamp, 60)),
        ),
        [
            (True, date(2025, 3, 4), "23:59:00-00:00:00"),
            (True, date(1969, 12, 31), "23:58:00-23:59:00"),
        ],
    )


def test_mean_price_matches_decimal_rounding(spark):
    rng = random.Random(1)
    groups = [
        [round(rng.uniform(-50, 500), scale) for _ in range(rng.choice((1, 2, 4, 7)))]
        for scale in rng.choices((2, 3, 12), (6, 3, 1), k=3_000)
    ]
    rows = [
        (group_id, price) for group_id, prices in enumerate(groups) for price in prices
    ]
    prices_df = spark.createDataFrame(rows, "number long, price double")
    expected = [
        to_cents(sum(Decimal(str(price)) for price in group) / len(group))
        for group in groups
    ]
    assert_rows_equal(
        prices_df.groupBy("number").agg(mean_price(col("price"), count("*"))),
        enumerate(expected),
    )


def test_spread_pct_matches_decimal_rounding(spark):
    ranges = [
        (Decimal(low), low + Decimal(cents) / 100)
        for low in (8, 200, 400, 333)
        for cents in range(1_300)
    ]
    expected = [
        (float(low), float(high), to_cents((high - low) / low * 100))
        for low, high in ranges
    ]
    expected += [(0.0, 5.0, 0.0), (-1.0, 5.0, 0.0)]
    candles_df = spark.createDataFrame(
        [row[:2] for row in expected], "low double, high double"
    )
    assert_rows_equal(candles_df.select("*", spread_pct()), expected)


def test_counts_distinct_offsets_across_bitmap_word_boundaries(spark):
    offsets = [0, 0, 62, 63, 63, 64, 2**32 + 63, 2**62, -1]
    by_word = spark.createDataFrame(
        [(offset,) for offset in offsets], "offset long"
    ).groupBy(offset_word("offset"))
    assert_rows_equal(
        by_word.agg(count_distinct_offsets("offset").alias("count")).agg(
            F.sum("count")
        ),
        [(len(set(offsets)),)],
    )


def test_large_prices_match_decimal_rounding_without_overflow(spark):
    rng = random.Random(3)
    groups = [
        [10000000000.005],
        [-99999999999.995],
        [123456789012345.67],
        [9e12 + 0.01] * 4_000 + [9e12] * 4_000,
    ]
    groups += [
        [round(10 ** rng.uniform(8, 15), 3) for _ in range(rng.choice((1, 2, 4)))]
        for _ in range(500)
    ]
    expected = [
        to_cents(sum(Decimal(str(price)) for price in group) / len(group))
        for group in groups
    ]
    groups, expected = [*groups, [1e307], [1.5e308, 1.5e308]], [
        *expected,
        1e307,
        1.5e308,
    ]
    rows = [
        (group_id, price) for group_id, prices in enumerate(groups) for price in prices
    ]
    prices_df = spark.createDataFrame(rows, "number long, price double")
    assert_rows_equal(
        prices_df.groupBy("number").agg(mean_price(col("price"), count("*"))),
        enumerate(expected),
    )

    expected_spreads = [
        (2e10, 2e10 + 1e6 * step, (step + 1) / 200) for step in range(1, 999, 2)
    ]
    candles_df = spark.createDataFrame(
        [row[:2] for row in expected_spreads], "low double, high double"
    )
    assert_rows_equal(candles_df.select("*", spread_pct()), expected_spreads)
