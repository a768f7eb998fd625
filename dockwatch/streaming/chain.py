"""A pipeline that fans out one log of decoded readings to the alert monitor, session monitor and state merge."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockwatch.operators.snapshots import require_arrival_order
from dockwatch.plans.maintenance import merge_readings_into_state
from dockwatch.schemas import STATION_READINGS
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.tables import Table
from dockwatch.streaming.alerts import start_empty_alerts
from dockwatch.streaming.control import start_all
from dockwatch.streaming.monitors import start_reading_log
from dockwatch.streaming.sessions import start_reporting_sessions
from dockwatch.streaming.sinks import for_each_batch


@dataclass(frozen=True)
class MonitorPipeline:
    """Runs the monitors. ``folder`` holds the ``readings`` log and the checkpoints that a restart resumes from."""

    alerts: AppendOnlyLog
    sessions: Table
    state: Table
    folder: str

    def readings(self) -> AppendOnlyLog:
        """Return the readings log shared by all three consumers."""
        return AppendOnlyLog(
            self.state.spark, f"{self.folder}/readings", STATION_READINGS.schema
        )

    def start(
        self, messages: DataFrame, trigger: str | None = None
    ) -> list[StreamingQuery]:
        """Start all queries, or none if any fails to start. The decoding query is first in the result."""
        return start_all(self._start_each(messages, trigger))

    def _start_each(
        self, messages: DataFrame, trigger: str | None
    ) -> Iterator[StreamingQuery]:
        def merge_batch(batch_df: DataFrame, _: int) -> None:
            merge_readings_into_state(batch_df, self.state)

        checkpoint_root = f"{self.folder}/checkpoints"
        yield start_reading_log(
            messages, self.readings(), f"{checkpoint_root}/readings"
        )
        readings = require_arrival_order(self.readings().stream())
        yield start_empty_alerts(
            readings, self.alerts, f"{checkpoint_root}/alerts", trigger
        )
        yield start_reporting_sessions(
            readings, self.sessions, f"{checkpoint_root}/sessions", trigger
        )
        yield for_each_batch(readings, merge_batch, f"{checkpoint_root}/state", trigger)
