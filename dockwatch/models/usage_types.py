"""Usage types: clusters of stations with similar weekday occupancy profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_occupancy, occupancy_rate
from dockwatch.functions.times import hour_of_day, is_weekend
from dockwatch.operators.history import observed_hours
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize


def build_weekday_profiles(hourly_df: DataFrame) -> DataFrame:
    """Build mean-centred profiles of average weekday occupancy by hour, for stations with data for all 24 hours."""
    rate = F.least(F.greatest(occupancy_rate(), F.lit(0.0)), F.lit(1.0))
    hourly_rates = F.array(
        *(F.expr(f"avg(rate) FILTER (WHERE hour = {hour})") for hour in range(24))
    )
    return (
        observed_hours(hourly_df)
        .filter(has_occupancy() & ~is_weekend("updated_at"))
        .withColumns({"hour": hour_of_day("updated_at"), "rate": rate})
        .groupBy(*STATION_KEYS)
        .agg(F.count("*").alias("samples"), hourly_rates.alias("rates"))
        .withColumn(
            "level", F.aggregate("rates", F.lit(0.0), lambda acc, x: acc + x) / 24
        )
        .filter(F.col("level").isNotNull())
        .select(
            *STATION_KEYS,
            "samples",
            F.transform("rates", lambda mean: mean - F.col("level")).alias("profile"),
        )
    )


def cluster_stations_by_usage(
    hourly_df: DataFrame, num_clusters: int = 4, restarts: int = 2, seed: int = 1
) -> DataFrame:
    """Assign each station a ``usage_type`` with k-means and compute its Euclidean ``distance`` to the centroid.

    k-means can converge to a poor local optimum, so the lowest-cost model of ``restarts`` runs is used.
    """
    profiles = materialize(build_weekday_profiles(hourly_df), "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    output_columns = [*STATION_KEYS, "samples", "usage_type", "distance"]
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumns(
            {"usage_type": F.lit(0), "distance": F.lit(0.0)}
        ).select(output_columns)
    kmeans = KMeans(k=num_clusters, predictionCol="usage_type", maxIter=100, tol=0.0)
    candidate_models = (
        kmeans.setSeed(seed + restart).fit(profiles) for restart in range(restarts)
    )
    model = min(candidate_models, key=lambda candidate: candidate.summary.trainingCost)
    centroid = F.lit([point.tolist() for point in model.clusterCenters()])[
        F.col("usage_type")
    ]
    differences = F.zip_with(
        "profile", centroid, lambda value, centroid_value: value - centroid_value
    )
    distance = F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x, F.sqrt)
    return (
        model.transform(profiles)
        .withColumn("distance", distance)
        .select(output_columns)
    )
