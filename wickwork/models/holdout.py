"""Date-based train/test split for model evaluation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import utc_date


def latest_ingestion_date(bronze: DataFrame) -> date | None:
    """Return the UTC date of the latest batch, or None if the table is empty.

    Uses ingestion time because some event times are in the future.
    """
    return bronze.agg(utc_date(F.max("ingestion_timestamp"))).first()[0]
