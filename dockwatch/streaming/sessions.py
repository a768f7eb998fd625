"""Sessionize readings into each station's online periods. The session table is the only state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators.availability import filter_valid_readings
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize
from dockwatch.sources.tables import Table
from dockwatch.streaming.handover import get_or_compute_changes
from dockwatch.streaming.sinks import for_each_batch

MAX_SILENCE_SECONDS = 1800

_MERGE_AGGREGATES = {"started_at": F.min, "ended_at": F.max, "readings": F.sum}


def sessionize_readings(
    readings: DataFrame, max_silence_seconds: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Group each station's valid readings into sessions, splitting on gaps longer than ``max_silence_seconds``."""
    window = F.session_window("last_reported", f"{max_silence_seconds} seconds")
    sessions = filter_valid_readings(readings).groupBy(*STATION_KEYS, window)
    return sessions.agg(
        F.min("last_reported").alias("started_at"),
        F.max("last_reported").alias("ended_at"),
        F.count("*").alias("readings"),
    ).drop("session_window")


def _compute_session_changes(
    new_df: DataFrame, stored_df: DataFrame, max_silence_seconds: int
) -> DataFrame:
    """Return the stored sessions within the maximum gap of a new one, marked ``superseded``, and the merged sessions."""
    max_gap = F.make_dt_interval(secs=F.lit(max_silence_seconds))
    bounds_df = new_df.select(
        *STATION_KEYS, F.col("started_at") - max_gap, F.col("ended_at") + max_gap
    )
    bounds_df = bounds_df.toDF("near_city", "near_id", "earliest", "latest")
    same_station = (F.col("city") == F.col("near_city")) & (
        F.col("station_id") == F.col("near_id")
    )
    overlaps_bounds = (F.col("ended_at") >= F.col("earliest")) & (
        F.col("started_at") <= F.col("latest")
    )
    affected_df = stored_df.join(bounds_df, same_station & overlaps_bounds, "left_semi")

    station_window = Window.partitionBy(*STATION_KEYS).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        affected_df.unionByName(new_df)
        .withColumn("opens", F.col("started_at") > previous_end + max_gap)
        .withColumn("session", F.count_if("opens").over(station_window))
        .groupBy(*STATION_KEYS, "session")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _MERGE_AGGREGATES.items()
            )
        )
        .drop("session")
    )
    return affected_df.withColumn("superseded", F.lit(True)).unionByName(
        merged_df.withColumn("superseded", F.lit(False))
    )


def start_reporting_sessions(
    readings: DataFrame,
    sessions: Table,
    checkpoint: str,
    trigger: str | None = None,
    max_silence_seconds: int = MAX_SILENCE_SECONDS,
) -> StreamingQuery:
    """Merge each batch's sessions into the session table. A late report can merge two stored sessions."""

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        new_df = materialize(
            sessionize_readings(batch_df, max_silence_seconds), "sessions"
        )
        return _compute_session_changes(new_df, sessions.read(), max_silence_seconds)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = get_or_compute_changes(
            batch_df, batch_id, checkpoint, compute_changes
        )
        sessions.supersede(
            changes_df.filter("superseded"), changes_df.filter(~F.col("superseded"))
        )

    sessions.prepare()
    return for_each_batch(readings, process_batch, checkpoint, trigger)
