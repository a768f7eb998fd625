"""Compute rental and return availability from the service flags in messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.measures import has_station_key
from dockwatch.functions.times import day_of
from dockwatch.operators.snapshots import decode_snapshots, explode_stations
from dockwatch.schemas import STATION_KEYS

_FLAGS = ("is_installed", "is_renting", "is_returning")


def _is_off(flag: str) -> Column:
    """Check if a flag is off, which providers encode as integer 0, false or NON. Other or missing values mean on."""
    off_value_sql = f"CASE schema_of_variant({flag}) WHEN 'BIGINT' THEN '0' WHEN 'BOOLEAN' THEN 'false' ELSE 'NON' END"
    return F.col(flag).try_cast("string").eqNullSafe(F.expr(off_value_sql))


def compute_service_levels(messages: DataFrame) -> DataFrame:
    """Compute the fractions of readings that allowed rentals and returns, per station and publication day.

    A closed service always counts as unavailable. Readings with an open service and a null count are excluded.
    """
    readings = explode_stations(
        decode_snapshots(messages, ["station_id", "bikes", "docks"], raw_fields=_FLAGS)
    )
    not_installed, not_renting, not_returning = map(_is_off, _FLAGS)

    def compute_availability_rate(is_closed: Column, count_col: str) -> Column:
        return F.avg(
            (~(not_installed | is_closed) & (F.col(count_col) >= 1)).cast("int")
        )

    return (
        readings.filter(has_station_key())
        .groupBy(*STATION_KEYS, day_of("published_at").alias("report_day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(not_installed | not_renting | not_returning).alias(
                "closed_readings"
            ),
            compute_availability_rate(not_renting, "bikes").alias("rentable_share"),
            compute_availability_rate(not_returning, "docks").alias("returnable_share"),
        )
    )
