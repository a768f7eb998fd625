"""Forward-fill, seed and audit the hourly history.

The hourly table is unique on station and timestamp, so a per-station window over on-the-hour
rows contains fewer than 9,000 rows per year of history, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.measures import deterministic_randint
from dockwatch.functions.times import (
    epoch_day,
    day_of,
    epoch_hour_to_timestamp,
    epoch_hour,
    hour_of_day,
    hour_series,
    timestamp_literal,
    ceil_epoch_hour,
    on_full_hour,
)
from dockwatch.operators.keyed import get_latest_per_key, filter_by_keys
from dockwatch.operators.skew import join_group_totals
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize

PLACEHOLDER_CAPACITY = 20


def observed_hours(hourly_df: DataFrame) -> DataFrame:
    """Keep rows that fall exactly on the hour and have a non-null bike count."""
    return hourly_df.filter(on_full_hour("updated_at") & F.col("bikes").isNotNull())


def lag_by_step(
    value: Column, keys: Sequence[Column | str], order_col: Column, step: int
) -> Column:
    """Return ``value`` from the key's previous row if its ``order_col`` is exactly ``step`` lower, else null."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return F.when(
        F.lag(order_col).over(window) == order_col - step, F.lag(value).over(window)
    )


def generate_placeholder_hours(
    stations: DataFrame, start: datetime, end: datetime, seed: int
) -> DataFrame:
    """Generate a synthetic row for each station at hourly intervals from ``start`` to ``end``."""
    station_hours = stations.select(
        *STATION_KEYS,
        F.explode(hour_series(timestamp_literal(start), timestamp_literal(end))).alias(
            "updated_at"
        ),
    )
    bikes = deterministic_randint(
        [*STATION_KEYS, "updated_at"], PLACEHOLDER_CAPACITY, seed
    )
    return station_hours.withColumns(
        {"bikes": bikes.cast("double"), "capacity": F.lit(float(PLACEHOLDER_CAPACITY))}
    )


def forward_fill_hours(
    hourly_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Forward-fill each station's last known values to every full hour from ``start`` to ``end``.

    Each source row is exploded over the hours until the next one, which avoids joining to a station-hour grid.
    A null padding row per station covers the hours before its first source row.
    """
    in_range_df = hourly_df.filter(
        F.col("bikes").isNotNull()
        & F.col("updated_at").between(timestamp_literal(start), timestamp_literal(end))
    )
    source_df = in_range_df.withColumnRenamed("updated_at", "source_at")
    # Only a station's latest row between two full hours affects the result.
    off_hour_df = source_df.filter(~on_full_hour("source_at")).withColumn(
        "slot", epoch_hour("source_at")
    )
    padded_df = (
        source_df.filter(on_full_hour("source_at"))
        .unionByName(
            get_latest_per_key(
                off_hour_df, [*STATION_KEYS, "slot"], ["source_at"]
            ).drop("slot")
        )
        .unionByName(
            hourly_df.select(*STATION_KEYS).distinct(), allowMissingColumns=True
        )
    )
    next_source_hour = F.lead("first_hour").over(
        Window.partitionBy(*STATION_KEYS).orderBy("source_at")
    )
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    return (
        padded_df.withColumn(
            "first_hour",
            ceil_epoch_hour(F.coalesce("source_at", timestamp_literal(start))),
        )
        .withColumn(
            "last_hour",
            F.coalesce(next_source_hour - 1, epoch_hour(timestamp_literal(end))),
        )
        .filter(first_hour <= last_hour)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            *STATION_KEYS,
            epoch_hour_to_timestamp(F.col("hour")).alias("hour_start"),
            "source_at",
            "bikes",
            "capacity",
        )
        .withColumn("observed", F.col("source_at").eqNullSafe(F.col("hour_start")))
    )


def _decode_hour_mask(mask: Column) -> Column:
    """Decode a bitmask for the row's ``day`` into an array of epoch hours. Usually only one bit is set."""
    scanned_bits = F.filter(
        F.sequence(F.lit(0), F.lit(23)), lambda bit: F.getbit(mask, bit) == 1
    )
    set_bits = F.when(F.bit_count(mask) == 1, F.array(F.bit_count(mask - 1))).otherwise(
        scanned_bits
    )
    return F.transform(set_bits, lambda bit: F.col("day") * 24 + bit)


def history_gaps(hourly_df: DataFrame) -> DataFrame:
    """Find gaps in each station's hourly history and count how many of their hours are missing city-wide.

    Each station-day is first aggregated to a 24-bit mask, so only one row per station-day is shuffled.
    """
    daily_masks = materialize(
        hourly_df.filter(F.col("bikes").isNotNull())
        .withColumn("hour_of_day", hour_of_day("updated_at"))
        .groupBy(*STATION_KEYS, epoch_day("updated_at").alias("day"))
        .agg(F.bit_or(F.expr("shiftleft(1, hour_of_day)")).alias("mask"))
    )
    mask = F.col("mask")
    observed_intervals = F.arrays_zip(
        _decode_hour_mask(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))).alias(
            "back"
        ),
        _decode_hour_mask(mask.bitwiseAND(F.bitwise_not(F.shiftright(mask, 1)))).alias(
            "until"
        ),
    )
    gaps = (
        daily_masks.select(*STATION_KEYS, F.inline(observed_intervals))
        .withColumn(
            "gone",
            F.lag("until").over(Window.partitionBy(*STATION_KEYS).orderBy("back")),
        )
        .filter(F.col("back") > F.col("gone") + 1)
    )
    # Rank each city's observed hours so the number inside a gap can be computed by subtracting ranks.
    city_hours = (
        daily_masks.groupBy("city", "day")
        .agg(F.bit_or(mask).alias("mask"))
        .select("city", F.explode(_decode_hour_mask(mask)).alias("hour"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("city").orderBy("hour"))
        )
    )
    for boundary in ("gone", "back"):
        gaps = gaps.join(
            city_hours.toDF("city", boundary, f"{boundary}_rank"), ["city", boundary]
        )
    missing_hours = F.col("back") - F.col("gone") - 1
    return gaps.select(
        *STATION_KEYS,
        epoch_hour_to_timestamp(F.col("gone") + 1).alias("gap_start"),
        epoch_hour_to_timestamp(F.col("back") - 1).alias("gap_end"),
        missing_hours.alias("missing_hours"),
        (missing_hours - (F.col("back_rank") - F.col("gone_rank") - 1)).alias(
            "city_wide_hours"
        ),
    )


def find_roster_changes(hourly_df: DataFrame) -> DataFrame:
    """Find stations added or removed between two consecutive days on which their city has data."""
    day = F.col("report_day")
    station_days = hourly_df.select(
        *STATION_KEYS, day_of("updated_at").alias("report_day")
    ).distinct()
    station_window = Window.partitionBy(*STATION_KEYS).orderBy(day)

    def build_change_event(
        change_type: str, report_day: Column, condition: Column
    ) -> Column:
        return F.struct(
            report_day.alias("report_day"),
            F.when(condition, change_type).alias("movement"),
        )

    candidates = F.array(
        build_change_event(
            "appeared", day, ~F.lag(day).over(station_window).eqNullSafe(day - 1)
        ),
        build_change_event(
            "vanished", day + 1, ~F.lead(day).over(station_window).eqNullSafe(day + 1)
        ),
    )
    change_events = (
        station_days.withColumn("candidates", candidates)
        .select(*STATION_KEYS, F.inline("candidates"))
        .dropna()
    )
    comparable_days = (
        station_days.groupBy("city", day)
        .agg(F.count("*").alias("roster_size"))
        .withColumn("size_before", lag_by_step(F.col("roster_size"), ["city"], day, 1))
        .filter(F.col("size_before").isNotNull())
    )
    changes = change_events.join(comparable_days, ["city", "report_day"])
    return changes.select("city", "report_day", "station_id", "movement", "roster_size")


def build_repair_report(
    repaired_df: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Report the table's values ``before`` and ``after`` the repair for each repaired hour."""
    keys = [*STATION_KEYS, "updated_at"]
    old_values = filter_by_keys(before, repaired_df, keys, "updated_at").select(
        *keys,
        F.lit("replaced").alias("outcome"),
        F.col("bikes").alias("old_bikes"),
        F.col("capacity").alias("old_capacity"),
    )
    report_df = (
        filter_by_keys(after, repaired_df, keys, "updated_at")
        .join(old_values, keys, "left")
        .fillna({"outcome": "inserted"})
    )
    return join_group_totals(
        report_df,
        after.groupBy(*STATION_KEYS).agg(F.count("*").alias("stored_rows")),
        STATION_KEYS,
    )


def build_daily_manifest(hourly_df: DataFrame, tier: str) -> DataFrame:
    """Compute row, station and bike totals per city and day, for reconciliation after moving data."""
    return hourly_df.groupBy("city", day_of("updated_at").alias("report_day")).agg(
        F.lit(tier).alias("tier"),
        F.count("*").alias("stored_rows"),
        F.count_distinct("station_id").alias("stations"),
        F.sum("bikes").alias("total_bikes"),
    )
