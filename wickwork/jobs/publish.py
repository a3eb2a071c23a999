"""Publishing feed quotes to the tick topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from wickwork.operators.encoding import encode_quotes, is_publishable
from wickwork.sources.topics import Topic

logger = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when the topic does not acknowledge all messages."""


@dataclass(frozen=True)
class PublishReport:
    """Counts of quotes now on the topic, skipped because of a missing value, and newly written by this run."""

    published: int
    unpublished: int
    stored: int


def publish_quotes(quotes: DataFrame, topic: Topic) -> PublishReport:
    """Send every publishable quote as a message, blocking until all are acknowledged."""
    total, publishable = quotes.agg(count("*"), count_if(is_publishable())).first()
    try:
        stored = topic.send(encode_quotes(quotes))
    except Exception as error:
        logger.error(
            "Delivery to %s failed: up to %d messages are unconfirmed",
            topic,
            publishable,
        )
        raise DeliveryError(
            f"up to {publishable} messages did not reach {topic}"
        ) from error
    report = PublishReport(
        publishable, total - publishable, publishable if stored is None else stored
    )
    logger.info(
        "Published %d quotes, %d of them new; %d were unfit",
        publishable,
        report.stored,
        report.unpublished,
    )
    return report
