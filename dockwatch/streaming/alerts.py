"""Alerts for stations that stay empty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.measures import has_station_key
from dockwatch.functions.times import seconds_between
from dockwatch.operators.timeline import Timeline
from dockwatch.schemas import STATION_KEYS
from dockwatch.scratch import staged
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.streaming.handover import BatchStateStore
from dockwatch.streaming.sinks import for_each_batch


@dataclass(frozen=True)
class AlertRule:
    """Raise after ``empty_seconds`` without a bike; clear only at ``restocked_bikes``, so alerts don't flap."""

    empty_seconds: int = 1800
    restocked_bikes: int = 3


def _compute_alert_state(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute ``empty_since`` and ``alerting`` for new readings, continuing from the previous batch's state."""
    timeline = Timeline(readings, STATION_KEYS, ["seq"])
    is_empty = F.col("bikes") == 0
    df = timeline.following(
        timeline.cluster(readings).distinct(), next_seq=F.col("seq")
    )
    df = timeline.previous(df, bikes_before=F.col("bikes"))
    empty_start = F.when(
        is_empty & ~F.col("bikes_before").eqNullSafe(0), F.col("polled_at")
    )
    df = timeline.carried(df, empty_since=F.coalesce("empty_since", empty_start))
    should_raise = is_empty & (
        seconds_between("empty_since", "polled_at") >= rule.empty_seconds
    )
    alert_signal = F.when(should_raise, True).when(
        F.col("bikes") >= rule.restocked_bikes, False
    )
    df = timeline.carried(df, alerting=F.coalesce("alerting", alert_signal))
    return timeline.previous(df, was_alerting=F.col("alerting"))


def start_empty_alerts(
    readings: DataFrame,
    alerts: AppendOnlyLog,
    checkpoint: str,
    trigger: str | None = None,
    rule: AlertRule = AlertRule(),
) -> StreamingQuery:
    """Start a query that logs ``raised`` and ``cleared`` events. Readings must arrive in ``seq`` order.

    The only state is each station's latest reading.
    """
    state_store = BatchStateStore(checkpoint)
    valid_df = readings.filter(has_station_key() & (F.col("bikes") >= 0)).select(
        *STATION_KEYS,
        "seq",
        "polled_at",
        "bikes",
        F.lit(None).cast("timestamp").alias("empty_since"),
        F.lit(None).cast("boolean").alias("alerting"),
    )
    is_transition = F.col("fresh") & (
        F.col("alerting") != F.coalesce("was_alerting", F.lit(False))
    )
    is_latest = F.col("next_seq").isNull()
    event_type = F.when(F.col("alerting"), "raised").otherwise("cleared")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_state_df = _compute_alert_state(
            state_store.prepend(batch_df, batch_id), rule
        )
        with staged(alert_state_df.filter(is_transition | is_latest)) as staged_df:
            alerts.write_batch(
                staged_df.filter(is_transition).withColumn("alert", event_type),
                batch_id,
            )
            state_store.leave(
                staged_df.filter(is_latest).select(batch_df.columns), batch_id
            )

    return for_each_batch(valid_df, process_batch, checkpoint, trigger)
