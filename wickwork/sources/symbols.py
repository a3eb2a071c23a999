"""Reader for the symbol allowlist."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wickwork.schemas import SYMBOL_SCHEMA
from wickwork.sources.tables import read_table


def read_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Read symbols from an inline list ('list:AAA,BBB') or a table path."""
    if not source.startswith("list:"):
        return read_table(spark, source, SYMBOL_SCHEMA).select("symbol")
    return spark.createDataFrame(
        pa.table({"symbol": sorted(set(source.removeprefix("list:").split(",")))})
    )
