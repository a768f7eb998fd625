"""Linear trends that identify stations with steadily falling or rising bike counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import day_of
from dockwatch.schemas import STATION_KEYS


def station_trends(daily_df: DataFrame, origin: date, min_days: int = 7) -> DataFrame:
    """Fit a least-squares regression of each station's daily mean bike count on days since ``origin``."""
    x, y = F.col("x"), F.col("avg_bikes")
    has_variance = F.min(y) < F.max(y)
    covariance = F.covar_pop(x, y)
    slope = F.try_divide(covariance, F.var_pop(x))
    return (
        daily_df.filter(y.isNotNull())
        .withColumn("x", F.datediff(day_of("updated_at"), F.lit(origin)))
        .groupBy(*STATION_KEYS)
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct(x).alias("days"),
            F.when(has_variance, slope).otherwise(0.0).alias("slope"),
            F.when(has_variance, F.avg(y) - slope * F.avg(x))
            .otherwise(F.min(y))
            .alias("intercept"),
            F.when(has_variance, F.try_divide(slope * covariance, F.var_pop(y))).alias(
                "r_squared"
            ),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )
