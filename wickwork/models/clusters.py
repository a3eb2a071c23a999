"""Cluster symbols by activity, trade size and average spread, so that alert thresholds can be set per cluster."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_distinct, lit, log1p

from wickwork.functions.prices import range_pct
from wickwork.operators.candles import price_range, tick_count
from wickwork.schemas import SYMBOL_MINUTE
from wickwork.sources.scratch import materialize

NUM_CLUSTERS = 4

_FEATURES = ("tick_count", "avg_volume", "avg_spread_pct")
# k-means can converge to a poor local optimum, so restart it while over half of the variance is unexplained.
_EARLY_STOP_THRESHOLD = 0.5
_NUM_INITIALISATIONS = 5


def compute_symbol_features(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's tick count, mean volume per tick and mean unrounded spread per minute."""
    candles = ticks.groupBy(*SYMBOL_MINUTE).agg(
        tick_count(), F.sum("volume").alias("volume"), *price_range()
    )
    return candles.groupBy("symbol").agg(
        F.sum("tick_count").alias("tick_count"),
        (F.sum("volume") / F.sum("tick_count")).alias("avg_volume"),
        avg(range_pct()).alias("avg_spread_pct"),
    )


def cluster_symbols(ticks: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each symbol's features and a `cluster_id`, assigned by k-means on the standardised log features."""
    features = materialize(compute_symbol_features(ticks), "traits")
    num_symbols, num_distinct_points = features.agg(
        count("*"), count_distinct(*_FEATURES)
    ).first()
    num_clusters = min(num_clusters, num_distinct_points)
    if num_clusters < 2:
        return features.withColumn("cluster_id", lit(0))

    log_features = features.withColumn(
        "logs", array_to_vector(array(*[log1p(name) for name in _FEATURES]))
    )
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features").fit(
        log_features
    )
    scaled = scaler.transform(log_features)
    total_variance = (num_symbols - 1) * scaler.std.numNonzeros()

    def compute_loss(model: KMeansModel) -> float:
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        return num_empty_clusters + cost / total_variance if cost else 0.0

    models = []
    for seed in range(_NUM_INITIALISATIONS):
        models.append(
            KMeans(
                k=num_clusters,
                seed=seed,
                tol=0.0,
                maxIter=300,
                predictionCol="cluster_id",
            ).fit(scaled)
        )
        if compute_loss(models[-1]) <= _EARLY_STOP_THRESHOLD:
            break
    return (
        min(models, key=compute_loss)
        .transform(scaled)
        .select(*features.columns, "cluster_id")
    )
