"""Cluster rooms into segments with similar broadcast hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.operators.room_timelines import room_observations
from roompulse.scratch import materialize_with_metrics

SEGMENTS = 4


def hour_profiles(history: DataFrame) -> DataFrame:
    """Return each room's `peak_hour` and `profile`, its share of distinct observations by hour of day."""
    hourly_counts = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        room_observations(history)
        .select("rid", "crawled_at")
        .distinct()
        .withColumn("hour", F.hour("crawled_at"))
        .groupBy("rid")
        .agg(F.expr(f"array({hourly_counts}) AS counts"), F.count("*").alias("total"))
        .selectExpr(
            "rid",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / total) AS profile",
        )
    )


def segment_rooms(
    history: DataFrame, num_segments: int = SEGMENTS, num_runs: int = 2
) -> DataFrame:
    """Return `(rid, peak_hour, segment)` from the best of `num_runs` k-means fits on `hour_profiles`."""
    profiles, metrics = materialize_with_metrics(
        hour_profiles(history), rooms="count(*)"
    )
    if not metrics["rooms"]:
        return profiles.select("rid", "peak_hour", F.lit(0).alias("segment"))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=1e-3, solver="row", predictionCol="segment"
    )
    models = (kmeans.setSeed(seed).fit(features) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("rid", "peak_hour", "segment")
