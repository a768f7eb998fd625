"""Conversion of hourly history from the paged feeds' local time to UTC."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import (
    HOUR,
    epoch_day,
    hour_of_day,
    parse_offset_timestamp,
)
from dockwatch.operators import feeds
from dockwatch.operators.city_days import CityDayPartitioner
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.operators.skew import can_broadcast, get_shuffle_partition_count
from dockwatch.schemas import STATION_KEYS, UTC_HOURS
from dockwatch.scratch import materialize


def infer_utc_offsets(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the most frequent ``offset_minutes`` in each city's accepted page records. Ties resolve to the lowest."""
    raw_time_dialects = {
        name: replace(layout, iso_times=False)
        for name, layout in feeds.DIALECTS.items()
        if layout.iso_times
    }
    records = feeds.parse_paged_records(
        feeds.route_feeds(responses, registry), ["last_reported"], raw_time_dialects
    )
    records_with_offset = records.filter(
        parse_offset_timestamp(
            F.col("last_reported"), compact_offsets=False
        ).isNotNull()
    )
    offset = (
        F.regexp_extract("last_reported", r"[+-]\d\d:\d\d$", 0)
        .try_cast("interval hour to minute")
        .cast("int")
    )
    offset_counts = records_with_offset.groupBy(
        "city", F.coalesce(offset, F.lit(0)).alias("minutes")
    ).count()
    return offset_counts.groupBy("city").agg(
        F.max_by("minutes", F.struct("count", -F.col("minutes"))).alias(
            "offset_minutes"
        )
    )


def convert_to_utc(hourly_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert ``UTC_HOURS`` rows with a null ``offset_minutes`` to UTC and record the offset applied.

    Rows that an interrupted run left at both their local and UTC timestamps are deduplicated. Input
    clustered by day, such as a table's day partitions, remains clustered by day.
    """
    needs_conversion = F.col("offset_minutes").isNull()
    offset = F.coalesce("stated", F.lit(0))
    columns = {
        "updated_at": F.col("updated_at")
        - F.make_dt_interval(mins=F.when(needs_conversion, offset).otherwise(0)),
        "offset_minutes": F.coalesce("offset_minutes", offset),
        "moved_now": needs_conversion,
    }
    dated_df = hourly_df.withColumn(
        "day", F.coalesce(epoch_day("updated_at"), F.lit(0))
    )
    row_counts = materialize(_count_city_day_rows(dated_df), "city-days")
    converted_df = _join_offsets(
        dated_df, materialize(offsets.toDF("city", "stated"), "offsets"), row_counts
    ).withColumns(columns)
    days_to_dedupe = _find_days_with_possible_duplicates(row_counts)
    needs_dedupe = F.col("day").isin(list(days_to_dedupe))
    repartitioned_df = converted_df.filter(needs_dedupe).repartition(
        get_shuffle_partition_count(
            hourly_df.sparkSession, sum(days_to_dedupe.values())
        ),
        *STATION_KEYS,
    )
    deduplicated_df = get_latest_per_key(
        repartitioned_df, UTC_HOURS.keys, ["moved_now"]
    ).hint("rebalance", "day")
    return deduplicated_df.unionByName(converted_df.filter(~needs_dedupe)).drop(
        "day", "moved_now"
    )


def _count_city_day_rows(dated_df: DataFrame) -> DataFrame:
    """Count ``rows``, ``distinct_keys`` with a timestamp and already converted (``moved``) rows per city and day."""
    # Keys with the same offset into the hour differ only by hour of day. A 24-bit mask gives an exact
    # distinct count with map-side aggregation, whereas count_distinct would shuffle every row.
    micros_past_hour = F.pmod(F.unix_micros("updated_at"), HOUR * 1_000_000)
    distinct_hours = F.coalesce(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))), F.lit(0)
    )
    counts = {
        "rows": F.count("*"),
        "distinct_keys": distinct_hours,
        "moved": F.count("offset_minutes"),
    }
    return (
        dated_df.withColumn("hour", hour_of_day("updated_at"))
        .groupBy(*STATION_KEYS, "day", micros_past_hour)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("city", "day")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def _find_days_with_possible_duplicates(row_counts: DataFrame) -> dict[int, int]:
    """Return the row count of each day that may contain duplicate keys after conversion.

    If the table is partially converted, every day is included.
    """
    daily_stats = (
        row_counts.groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "distinct_keys", "moved")))
        .collect()
    )
    is_partially_converted = (
        0 < sum(day.moved for day in daily_stats) < sum(day.rows for day in daily_stats)
    )
    return {
        day.day: day.rows
        for day in daily_stats
        if is_partially_converted or day.distinct_keys < day.rows
    }


def _join_offsets(
    dated_df: DataFrame, offsets: DataFrame, row_counts: DataFrame
) -> DataFrame:
    if can_broadcast(offsets):
        return dated_df.join(offsets, "city", "left")
    # Shuffling by city alone would put an entire city in one partition and mix all days in every partition.
    partitioner = CityDayPartitioner(row_counts)
    daily_offsets = partitioner.copy(
        row_counts.select("city", "day").join(offsets, "city")
    )
    return (
        partitioner.deal(dated_df)
        .join(daily_offsets.hint("shuffle_hash"), ["city", "day", "task"], "left")
        .drop("task")
    )
