"""Clustering players by play style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.rows import filter_not_null
from playstrata.sources.scratch import materialize_with_aggregate

# Maps each play style feature to its source column in the activity table.
STYLE_FEATURES = {
    "fighting": "EnemiesDefeated",
    "questing": "QuestsCompleted",
    "roaming": "DistanceTraveled",
    "chatting": "ChatMessagesSent",
    "spending": "CurrencySpent",
}


def compute_play_styles(activity: DataFrame) -> DataFrame:
    """Compute ln(1 + mean) of each style field per player, over valid "Playing" records."""
    fields = STYLE_FEATURES.values()
    return (
        filter_not_null(activity, "PlayerID", *fields)
        .filter((F.col("ActivityType") == "Playing") & (F.least(*fields) >= 0))
        .groupBy("PlayerID")
        .agg(
            *(
                F.log1p(F.avg(field)).alias(name)
                for name, field in STYLE_FEATURES.items()
            )
        )
    )


def segment_players(
    activity: DataFrame, num_segments: int = 5, seed: int = 0, max_iterations: int = 500
) -> DataFrame:
    """Add a k-means ``segment`` to the output of :func:`compute_play_styles`.

    Features are scaled to unit variance for clustering. Raises ``RuntimeError`` if the fit does not
    converge before ``max_iterations``.
    """
    any_varies = F.greatest(*(F.max(name) > F.min(name) for name in STYLE_FEATURES))
    styles, has_variance = materialize_with_aggregate(
        compute_play_styles(activity), any_varies
    )
    if not has_variance:
        return styles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(STYLE_FEATURES), outputCol="raw"
    ).transform(styles)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    k_means = KMeans(k=num_segments, seed=seed, maxIter=max_iterations, tol=0.01)
    model = k_means.setPredictionCol("segment").fit(scaled)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"The segments did not settle in {max_iterations} iterations"
        )
    return model.transform(scaled).drop("raw", "features")
