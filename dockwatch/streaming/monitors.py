"""Small streaming jobs that each connect one transformation to a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.measures import has_station_key
from dockwatch.functions.times import hour_start
from dockwatch.operators.availability import latest_status, filter_valid_readings
from dockwatch.operators.receipts import build_message_receipts
from dockwatch.operators.snapshots import to_observations, with_arrival_order
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import materialize
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.tables import Table
from dockwatch.streaming import aggregates
from dockwatch.streaming.sinks import for_each_batch, stream_append, stream_upsert
from dockwatch.streaming.totals import stream_totals


def start_reading_log(
    messages: DataFrame, readings: AppendOnlyLog, checkpoint: str
) -> StreamingQuery:
    """Decode messages and append each reading to the log exactly once, with ``seq`` and ``polled_at``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings.write_batch(
            with_arrival_order(materialize(batch_df, "decoded"), batch_id), batch_id
        )

    return for_each_batch(to_observations(messages), process_batch, checkpoint)


def start_hourly_means(
    readings: DataFrame,
    hourly_table: Table,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain hourly means without a watermark, so late readings always update their hour."""
    return stream_totals(
        readings, aggregates.hourly_totals(), hourly_table, checkpoint, trigger
    )


def start_watermarked_hours(
    observations: DataFrame,
    hourly_table: Table,
    dead_letter_log: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
    delay: str = "2 hours",
) -> StreamingQuery:
    """Maintain hourly means with a watermark of ``delay``, and log every rejected reading with its ``reason``.

    The raw readings are unioned with the aggregate. Spark emits every hour that a batch updated, so a
    reading whose hour is missing from that output was dropped by the watermark.
    """
    means_df = aggregates.watermarked_hourly_means(observations, delay).select(
        F.struct("*").alias("mean")
    )
    combined_df = means_df.unionByName(
        observations.select(F.struct("*").alias("reading")), allowMissingColumns=True
    )
    reason = (
        F.when(~has_station_key(), "no_station")
        .when(F.col("last_reported").isNull(), "no_time")
        .when(aggregates.is_future_dated(), "too_early")
        .when(F.col("readings").isNull(), "too_late")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, join_keys = materialize(batch_df), [*STATION_KEYS, "updated_at"]
        updates_df, readings_df = (
            batch_df.dropna(subset=name).select(f"{name}.*")
            for name in ("mean", "reading")
        )
        hourly_table.upsert_increment(updates_df)
        readings_df = readings_df.withColumn("updated_at", hour_start("last_reported"))
        joined_df = readings_df.join(
            updates_df.select(*join_keys, "readings"), join_keys, "left"
        )
        dead_letter_log.write_batch(
            joined_df.withColumn("reason", reason).dropna(subset="reason"), batch_id
        )

    hourly_table.prepare()
    return for_each_batch(combined_df, process_batch, checkpoint, trigger, "update")


def start_distinct_reports(
    messages: DataFrame,
    reports: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Deduplicate the reports in the messages and append them to the log."""
    return stream_append(
        aggregates.deduplicate_reports(to_observations(messages), remember),
        reports,
        checkpoint,
        trigger,
    )


def start_receipts(
    messages: DataFrame,
    receipts: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Record each message as consumed once it is decoded, for consumer lag reporting."""
    return stream_append(
        build_message_receipts(messages), receipts, checkpoint, trigger
    )


def start_latest_status(
    readings: DataFrame, state: Table, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert each station's latest status by event time, regardless of arrival order."""
    return stream_upsert(latest_status(readings), state, checkpoint, trigger)


def start_final_hours(
    readings: DataFrame,
    hourly_table: Table,
    late_log: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """Maintain hourly means of on-time readings, and append late readings to a log unaggregated."""
    return [
        stream_totals(
            readings,
            aggregates.on_time_hourly_means(),
            hourly_table,
            f"{checkpoint}/hourly",
            trigger,
        ),
        stream_append(
            filter_valid_readings(readings).filter(aggregates.is_late()),
            late_log,
            f"{checkpoint}/late",
            trigger,
        ),
    ]


def start_city_occupancy(
    readings: DataFrame, windows: Table, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window occupancy for each city."""
    return stream_totals(
        readings, aggregates.sliding_city_occupancy(), windows, checkpoint, trigger
    )


def start_prediction_errors(
    readings: DataFrame,
    predictions: Table,
    errors: Table,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain prediction errors. The predictions table is reread for each batch because it gets overwritten."""
    return stream_totals(
        readings,
        aggregates.prediction_errors(predictions.read),
        errors,
        checkpoint,
        trigger,
    )
