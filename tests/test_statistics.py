"""Test results that SQL cannot express against brute-force references or their guaranteed error bounds."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.builders import at, make_bronze_df, tick
from tests.comparison import assert_rows_equal, collect_rows, fetch_sql_rows
from wickwork.operators.clipping import clip_prices
from wickwork.operators.drawdown import max_drawdown
from wickwork.operators.profiling import stratified_sample
from wickwork.operators.quantiles import approximate_percentiles
from wickwork.operators.ticks import usable_ticks
from wickwork.plans import market, monitoring, quality
from wickwork.schemas import LOG_ORDER
from wickwork.sources.dataset import Dataset


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_sigma_clip(prices: list[float]) -> tuple:
    remaining, iterations = [Fraction(str(price)) for price in prices], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [
            price
            for price in remaining
            if (price - mean) ** 2 <= Fraction("3.5") ** 2 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(prices) - len(remaining),
                iterations,
                float(min(remaining)),
                float(max(remaining)),
                float(mean),
            )
        remaining, iterations = inliers, iterations + 1


def test_clipping_matches_exact_arithmetic_reference(spark, data_dir):
    daily_prices = fetch_sql_rows(
        "SELECT symbol, trade_date, list(price) FROM priced GROUP BY ALL", data_dir
    )
    expected = [(*key, *reference_sigma_clip(prices)) for *key, prices in daily_prices]
    assert_rows_equal(market.bad_price_clipping(spark, data_dir), expected)


def test_clipping_is_exact_at_threshold_and_for_sub_cent_differences(spark):
    cases = {
        "ON_THE_LIMIT": [100.1] * 49 + [200.3] * 4,
        "CASCADE": [100.0] * 40 + [100.0 + 3.0**power for power in range(-3, 9)],
        "WITHIN_A_CENT": [100.0] * 40 + [100.00001, 100.0001, 100.001, 100.01, 150.0],
    }
    bronze_df = make_bronze_df(
        spark,
        *[
            tick(0, price, symbol=symbol)
            for symbol, prices in cases.items()
            for price in prices
        ],
    )
    expected = [
        (symbol, *reference_sigma_clip(prices)) for symbol, prices in cases.items()
    ]
    assert_rows_equal(clip_prices(usable_ticks(bronze_df)).drop("trade_date"), expected)


def reference_max_drawdown(series: list[tuple]) -> tuple:
    """Return (peak, peak time, trough, trough time) of the first maximum drawdown in a sorted (time, price) series."""
    drawdowns = []
    for index, (time, price) in enumerate(series):
        peak_time, peak = max(series[: index + 1], key=lambda entry: entry[1])
        drawdowns.append(
            (
                Fraction(str(price)) / Fraction(str(peak)),
                index,
                peak,
                peak_time,
                price,
                time,
            )
        )
    return min(drawdowns)[2:]


def test_max_drawdown_picks_earliest_on_exact_tie(spark):
    # Many of these price ratios are mathematically equal but differ in double precision.
    rng = random.Random(8)
    prices = (1.1, 3.3, 9.9, 1.3, 3.9, 11.7, 2.3, 6.9)
    series = {
        f"S{index}": [
            (step * 1_300, rng.choice(prices)) for step in range(rng.randrange(1, 12))
        ]
        for index in range(300)
    }
    bronze_df = make_bronze_df(
        spark,
        *[
            tick(*entry, symbol=symbol)
            for symbol, entries in series.items()
            for entry in entries
        ],
    )
    expected = [
        (
            symbol,
            *reference_max_drawdown(
                [(at(seconds), price) for seconds, price in entries]
            ),
        )
        for symbol, entries in series.items()
    ]
    assert_rows_equal(
        max_drawdown(usable_ticks(bronze_df)).drop("drawdown_pct"), expected
    )


def assert_weighted_percentile(
    value: float, quantile: float, weighted_prices: list[tuple], slack: float
) -> None:
    total_weight = sum(weight for _, weight in weighted_prices)
    assert (
        sum(weight for price, weight in weighted_prices if price < value)
        <= (quantile + slack) * total_weight
    )
    assert (
        sum(weight for price, weight in weighted_prices if price <= value)
        >= (quantile - slack) * total_weight
    )


def test_value_area_matches_daily_volume_weighted_quantiles(spark, data_dir):
    daily_trades = defaultdict(list)
    query = "SELECT symbol, trade_date, price, volume FROM priced WHERE volume BETWEEN 1 AND 1000000"
    for symbol, day, price, volume in fetch_sql_rows(query, data_dir):
        daily_trades[symbol, day].append((price, volume))
    actual = collect_rows(market.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, sum(volume for _, volume in daily_trades[key]))
        for key in sorted(daily_trades)
    ]
    for symbol, day, _, *values in actual:
        for value, quantile in zip(values, (0.15, 0.5, 0.85), strict=True):
            assert_weighted_percentile(
                value, quantile, daily_trades[symbol, day], slack=0.0025
            )


def test_weighted_percentiles_stay_within_error_bound_on_large_skewed_input(spark):
    rng = random.Random(2)
    weighted_prices = [
        (rng.gauss(100, 5), rng.choices((1, 50, 200_000), (900, 99, 0.2))[0])
        for _ in range(30_000)
    ]
    percentiles = {f"p{percentile}": percentile for percentile in range(5, 100, 10)}
    df = spark.createDataFrame(weighted_prices, "price double, volume long").selectExpr(
        "0 AS day", "*"
    )
    _, _, *values = approximate_percentiles(
        df, ["day"], "price", "volume", percentiles
    ).first()
    for value, percentile in zip(values, percentiles.values(), strict=True):
        assert_weighted_percentile(
            value, percentile / 100, weighted_prices, slack=0.0025
        )


@pytest.mark.parametrize("data_dir", ["awkward_dir", "large_dir"], indirect=True)
def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT period, list_sort(list(epoch_ms(ingestion_timestamp) - epoch_us(own_time) // 1000))
        FROM (SELECT *, unnest([strftime(ingestion_timestamp, '%Y-%m-%d %H'), 'all']) AS period FROM bronze)
        WHERE own_time IS NOT NULL GROUP BY period
    """
    latencies = dict(fetch_sql_rows(query, data_dir))
    actual = collect_rows(monitoring.approx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (period, len(values)) for period, values in latencies.items()
    )
    for period, count, *values in actual:
        for value, quantile in zip(values, (0.5, 0.95, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                latencies[period][min_rank - 1]
                <= value
                <= latencies[period][max_rank - 1]
            )


def test_distinct_events_are_estimated_within_three_percent(spark, data_dir):
    query = "SELECT ingestion_timestamp::DATE, list(event_id) FROM bronze WHERE event_id IS NOT NULL GROUP BY 1"
    actual = collect_rows(monitoring.approx_distinct_events(spark, data_dir))
    cumulative_ids = []
    for row, (day, ids) in zip(
        actual, sorted(fetch_sql_rows(query, data_dir)), strict=True
    ):
        cumulative_ids += ids
        assert row[:3] == (day, len(ids), len(cumulative_ids))
        assert row[3:] == pytest.approx(
            (len(set(ids)), len(set(cumulative_ids))), rel=0.03, abs=2
        )


def test_stratified_sample_draws_twenty_rows_per_symbol_without_arrival_bias(
    spark, large_dir
):
    query = f"""
        SELECT symbol, {", ".join(LOG_ORDER)}, count(*) OVER (PARTITION BY symbol) AS size,
               row_number() OVER (PARTITION BY symbol ORDER BY arrival) * 2 <= size
        FROM (SELECT DISTINCT ON (arrival) * FROM bronze)
    """
    in_first_half = {row[:-1]: row[-1] for row in fetch_sql_rows(query, large_dir)}
    sample = collect_rows(
        quality.stratified_tick_sample(spark, large_dir),
        "symbol",
        *LOG_ORDER,
        "group_rows",
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(in_first_half)
    assert Counter(row[0] for row in sample) == {
        row[0]: min(row[-1], 20) for row in in_first_half
    }
    first_half_flags = [in_first_half[row] for row in sample if row[-1] >= 200]
    assert abs(sum(first_half_flags) - len(first_half_flags) / 2) <= 2.5 * math.sqrt(
        len(first_half_flags)
    )


def test_stratified_sample_ignores_row_order_and_duplicates(spark, awkward_dir):
    bronze_df = Dataset(spark, awkward_dir).bronze
    assert_rows_equal(
        stratified_sample(bronze_df.union(bronze_df).repartition(5)),
        collect_rows(stratified_sample(bronze_df)),
    )
