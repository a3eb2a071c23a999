"""Spark session setup for the CLI, and session configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", **ROCKSDB_STATE_SETTINGS}
# Required for Delta tables. Unlike the other settings, these can only be set at session startup.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def get_startup_settings(delta: bool = False) -> dict[str, str]:
    """Return the startup settings for an unattended job: Spark UI disabled and Delta optionally enabled."""
    return {"spark.ui.enabled": "false", **(DELTA_SETTINGS if delta else {})}


def build_session(app_name: str, delta: bool = False) -> SparkSession:
    """Return a session configured by `get_startup_settings`, applying `DEFAULT_SETTINGS` to any unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=get_startup_settings(delta))
        .getOrCreate()
    )
    for key, value in get_unconfigured_settings(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unconfigured_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in `settings` whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
