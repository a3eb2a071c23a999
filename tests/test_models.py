"""Tests that evaluate the models on holdout days and injected anomalies."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, when

from tests.builders import (
    DAY,
    BASE_TIME,
    at,
    make_bronze_df,
    make_bronze_row,
    make_df,
    symbols,
    tick,
)
from tests.comparison import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from wickwork.models.alert_forecast import (
    build_minute_examples,
    score_next_minute_alerts,
)
from wickwork.models.anomalies import score_ticks
from wickwork.models.clusters import cluster_symbols
from wickwork.models.holdout import latest_ingestion_date
from wickwork.models.regimes import label_regimes
from wickwork.models.volume_forecast import forecast_hourly_volume
from wickwork.operators.ticks import priced_ticks, traded_ticks, usable_ticks
from wickwork.plans import learning
from wickwork.sources.dataset import Dataset


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


NEXT_ALERTS = """
    SELECT now.symbol, now.window_start, coalesce(next.spread_pct > 3, false)
    FROM priced_minutes now
    LEFT JOIN priced_minutes next
        ON next.symbol = now.symbol AND next.window_start = now.window_start + INTERVAL 1 MINUTE
"""


@pytest.mark.parametrize(
    "tables, least_area", [("sample_dir", 0.6), ("large_dir", 0.8)]
)
def test_predicts_next_minute_alerts_on_holdout_day(spark, request, tables, least_area):
    data_dir = request.getfixturevalue(tables)
    sql = f"{NEXT_ALERTS} WHERE now.window_start::DATE = (SELECT max(ingestion_timestamp)::DATE FROM bronze)"
    predictions = collect_rows(learning.next_minute_alert_model(spark, data_dir))
    assert [row[:3] for row in predictions] == sorted(fetch_sql_rows(sql, data_dir))
    *_, labels, probabilities = map(np.array, zip(*predictions))
    assert area_under_curve(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.5)


def test_alert_labels_cross_midnight_and_are_false_for_empty_minutes(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    examples_df = build_minute_examples(priced_ticks(data.bronze, data.listed))
    assert_rows_equal(
        examples_df.drop("signals"), fetch_sql_rows(NEXT_ALERTS, awkward_dir)
    )


def test_alert_features_do_not_leak_future_ticks(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    cutoff = f"{at(180).isoformat()}Z"
    ticks_df = priced_ticks(data.bronze, data.listed)
    columns = ("symbol", "window_start", "signals")
    past_only_rows = collect_rows(
        build_minute_examples(ticks_df.filter(col("event_time") < cutoff)), *columns
    )
    assert past_only_rows == collect_rows(
        build_minute_examples(ticks_df).filter(col("window_start") < cutoff), *columns
    )


def test_alert_model_returns_probabilities_without_positive_examples(spark):
    ticks_df = usable_ticks(make_bronze_df(spark, tick(-DAY), tick(60 - DAY), tick(0)))
    assert collect_rows(score_next_minute_alerts(ticks_df, BASE_TIME.date())) == [
        ("AAA", at(0), False, 0.25)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_volume_forecast_beats_previous_day_and_zero_baselines(spark, request, tables):
    sql = """
        SELECT symbol, date_trunc('hour', event_time), sum(volume)::BIGINT
        FROM priced WHERE volume BETWEEN 0 AND 1000000 GROUP BY ALL
    """
    data_dir = request.getfixturevalue(tables)
    volumes = Counter(
        {
            (symbol, hour): volume
            for symbol, hour, volume in fetch_sql_rows(sql, data_dir)
        }
    )
    forecasts = collect_rows(learning.hourly_volume_forecast(spark, data_dir))
    assert len(forecasts) == 24 * Dataset(spark, data_dir).listed.count()
    assert all(
        actual == volumes[symbol, hour] and forecast >= 0
        for symbol, hour, actual, forecast in forecasts
    )

    error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    assert error < sum(
        abs(actual - volumes[symbol, hour - timedelta(1)])
        for symbol, hour, actual, _ in forecasts
    )
    assert error < sum(actual for *_, actual, _ in forecasts)


def test_volume_forecast_is_finite_for_edge_case_and_inactive_symbols(
    spark, awkward_dir
):
    forecasts = np.array(
        collect_values(
            learning.hourly_volume_forecast(spark, awkward_dir), "forecast_volume"
        )
    )
    assert len(forecasts) == 24 * Dataset(spark, awkward_dir).listed.count()
    assert np.isfinite(forecasts).all() and forecasts.min() == 0


def test_volume_forecast_uses_previous_day_baseline_when_it_performs_best(spark):
    trade_times = {"AAA": 0, "BBB": 3_600}
    payloads = [
        tick(time - lag * DAY, symbol=symbol)
        for symbol, time in trade_times.items()
        for lag in (0, 1, 4)
    ]
    ticks_df = usable_ticks(make_bronze_df(spark, *payloads * 30))
    forecast_df = forecast_hourly_volume(
        ticks_df, symbols(spark, *trade_times), BASE_TIME.date()
    )
    assert all(
        actual == forecast
        for actual, forecast in collect_rows(
            forecast_df, "actual_volume", "forecast_volume"
        )
    )


def test_volume_forecast_does_not_leak_holdout_day(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    ticks_df = traded_ticks(data.bronze, data.listed)
    holdout_date = latest_ingestion_date(data.bronze)
    with_holdout, without_holdout = (
        collect_rows(
            forecast_hourly_volume(input_df, data.listed, holdout_date).drop(
                "actual_volume"
            )
        )
        for input_df in (ticks_df, ticks_df.filter(col("trade_date") < holdout_date))
    )
    assert with_holdout == without_holdout


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_clusters_converge_with_low_inertia(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT symbol, sum(ticks)::BIGINT, sum(volume) / sum(ticks), avg(spread)
        FROM (
            SELECT symbol, count(*) AS ticks, sum(volume) AS volume, (max(price) / min(price) - 1) * 100 AS spread
            FROM priced WHERE volume BETWEEN 0 AND 1000000 GROUP BY symbol, window_start
        )
        GROUP BY symbol
    """
    clustered_df = learning.symbol_behaviour_clusters(spark, data_dir)
    assert_rows_equal(clustered_df.drop("cluster_id"), fetch_sql_rows(sql, data_dir))

    matrix = np.array([row[1:] for row in collect_rows(clustered_df)])
    log_features = np.log1p(matrix[:, :3])
    labels = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_each_symbol_gets_own_cluster_when_fewer_symbols_than_clusters(spark):
    ticks_df = usable_ticks(
        make_bronze_df(spark, tick(0), tick(0, symbol="BBB", volume=900))
    )
    assert collect_values(cluster_symbols(ticks_df), "cluster_id") == [0, 1]


def test_flags_only_injected_anomalies(spark):
    rng, rows = random.Random(4), []
    for offset in range(900):
        price = round(200 + offset / 30 + rng.gauss(0, 0.1), 2)
        payload = tick(offset * 3, price, volume=rng.randrange(100, 900))
        rows.append(
            make_bronze_row(offset, payload, ingested=offset * 3 + rng.uniform(0, 10))
        )
    rows[100]["price"] *= 1.2
    rows[200]["volume"] = 900_000
    rows[300]["ingestion_timestamp"] += timedelta(hours=2)
    rows[400]["source_timestamp"] = None

    scored_df = score_ticks(usable_ticks(make_df(spark, rows)))
    anomalies = collect_rows(
        scored_df.filter("is_anomaly"), "kafka_offset", "strongest_signal"
    )
    assert anomalies == [(100, "price"), (200, "volume"), (300, "latency")]


def test_every_usable_tick_gets_a_finite_score(spark, awkward_dir):
    scores = collect_values(
        learning.tick_anomaly_scores(spark, awkward_dir), "anomaly_score"
    )
    assert [(len(scores),)] == fetch_sql_rows(
        "SELECT count(*) FROM usable", awkward_dir
    )
    assert np.isfinite(scores).all()


def test_detects_injected_high_volatility_periods(spark):
    rng = random.Random(6)
    volatile_minutes = {*range(50, 70), *range(200, 210)}
    payloads = [
        tick(
            minute * 60 + second,
            rng.gauss(200, 3 if is_volatile and minute in volatile_minutes else 0.1),
            symbol=symbol,
        )
        for symbol, is_volatile in (("MOODY", True), ("STEADY", False))
        for minute in range(300)
        for second in range(1 if minute == 60 else 6)
    ]
    regimes_df = label_regimes(
        usable_ticks(make_bronze_df(spark, *payloads, tick(0, symbol="ONCE")))
    )
    turbulent_rows = collect_rows(
        regimes_df.filter("regime = 'turbulent'"), "symbol", "window_start"
    )
    assert turbulent_rows == [
        ("MOODY", at(minute * 60)) for minute in sorted(volatile_minutes)
    ]


def test_every_traded_minute_gets_a_regime(spark, awkward_dir):
    regimes_df = learning.volatility_regimes(spark, awkward_dir)
    regime_rows = collect_rows(
        regimes_df, "symbol", "window_start", "turbulent_probability"
    )
    expected_minutes = fetch_sql_rows(
        "SELECT symbol, window_start FROM priced_minutes", awkward_dir
    )
    assert [row[:2] for row in regime_rows] == sorted(expected_minutes)
    assert all(0 <= row[2] <= 1 for row in regime_rows)


@pytest.mark.parametrize(
    "days_later", [4, 35], ids=["on a Saturday", "after a long gap"]
)
def test_volume_forecast_handles_dissimilar_or_stale_training_days(
    spark, sample_dir, days_later
):
    data = Dataset(spark, sample_dir)
    trade_date = col("trade_date")
    ticks_df = traded_ticks(data.bronze, data.listed)
    holdout_date = latest_ingestion_date(data.bronze)
    shifted_df = ticks_df.withColumn(
        "trade_date",
        when(trade_date >= holdout_date, date_add(trade_date, days_later)).otherwise(
            trade_date
        ),
    )
    forecast_df = forecast_hourly_volume(
        shifted_df, data.listed, holdout_date + timedelta(days_later)
    )
    actual, forecast = np.array(
        collect_rows(forecast_df, "actual_volume", "forecast_volume")
    ).T
    assert np.abs(actual - forecast).sum() < actual.sum()


def test_regimes_report_masked_outliers_and_convergence(spark):
    prices = [
        150.0 if second in (600, 660) else 100 + second % 7 / 100
        for second in range(0, 1_800, 20)
    ]
    ticks_df = usable_ticks(
        make_bronze_df(
            spark, *[tick(20 * index, price) for index, price in enumerate(prices)]
        )
    )
    is_outlier = col("range_pct") > 25
    assert (
        collect_rows(
            label_regimes(ticks_df).filter(is_outlier | col("masked")),
            "masked",
            "converged",
        )
        == [(True, True)] * 2
    )
    assert (
        collect_rows(
            label_regimes(ticks_df, np.inf).filter(is_outlier), "regime", "masked"
        )
        == [("turbulent", False)] * 2
    )
    assert not any(
        collect_values(label_regimes(ticks_df, max_iterations=1), "converged")
    )
