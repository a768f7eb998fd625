"""Metrics and predicates shared across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum rain probability, in percent, for an hour to count as wet.
RAIN_THRESHOLD = 50


def occupancy_rate() -> Column:
    """Return ``bikes / capacity`` without clamping, or null if the capacity is 0."""
    return F.try_divide("bikes", "capacity")


def is_empty() -> Column:
    """Return whether the hourly average is less than one bike."""
    return F.col("bikes") < 1


def has_station_key() -> Column:
    """Return whether a reading has a non-null ``city`` and ``station_id``."""
    return F.col("city").isNotNull() & F.col("station_id").isNotNull()


def has_occupancy() -> Column:
    """Return whether a row has a bike count and a positive capacity."""
    return F.col("bikes").isNotNull() & (F.col("capacity") > 0)


def deterministic_randint(keys: Sequence[str], max_value: int, seed: int) -> Column:
    """Return a uniformly distributed integer from 0 to ``max_value``, inclusive.

    The value is a hash of the keys, so it is stable across repartitioning and task retries.
    """
    return F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), *keys), F.lit(max_value + 1)
    ).cast("int")
