"""Forecasting, clustering and scoring models trained on bronze data."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.models.alert_forecast import score_next_minute_alerts
from wickwork.models.anomalies import score_ticks
from wickwork.models.clusters import cluster_symbols
from wickwork.models.holdout import latest_ingestion_date
from wickwork.models.regimes import label_regimes
from wickwork.models.volume_forecast import forecast_hourly_volume
from wickwork.operators.ticks import priced_ticks, traded_ticks, usable_ticks
from wickwork.sources.dataset import Dataset


def next_minute_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-minute alert probability model on earlier days, and score the latest day."""
    data = Dataset(spark, data_dir)
    return score_next_minute_alerts(
        priced_ticks(data.bronze, data.listed), latest_ingestion_date(data.bronze)
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's hourly volume for the latest day from the preceding days."""
    data = Dataset(spark, data_dir)
    ticks = traded_ticks(data.bronze, data.listed)
    return forecast_hourly_volume(
        ticks, data.listed, latest_ingestion_date(data.bronze)
    )


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by activity, trade size and typical spread."""
    data = Dataset(spark, data_dir)
    return cluster_symbols(traded_ticks(data.bronze, data.listed))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by how far its price, size and latency deviate from its symbol's baseline."""
    return score_ticks(usable_ticks(Dataset(spark, data_dir).bronze))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each traded minute with its volatility regime (calm or turbulent) as context for alerts."""
    data = Dataset(spark, data_dir)
    return label_regimes(priced_ticks(data.bronze, data.listed))
