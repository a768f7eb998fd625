"""The live job, which computes hourly means and current state from snapshot messages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockwatch.functions.measures import has_station_key
from dockwatch.operators.availability import latest_status
from dockwatch.operators.snapshots import ARRIVAL_ORDER
from dockwatch.schemas import (
    DIVERTED_OBSERVATION_SCHEMA,
    OBSERVATION_SCHEMA,
    ORDERED_OBSERVATION_SCHEMA,
)
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.tables import Table
from dockwatch.streaming.control import start_all
from dockwatch.streaming.monitors import (
    start_hourly_means,
    start_reading_log,
    start_watermarked_hours,
)
from dockwatch.streaming.sinks import stream_append, stream_preview, stream_replace


@dataclass(frozen=True)
class Triggers:
    """The trigger interval for each table. None writes as soon as input is available."""

    hourly: str | None = "10 minutes"
    state: str | None = "7 minutes"


CATCH_UP_TRIGGERS = Triggers(hourly=None, state=None)


@dataclass(frozen=True)
class LiveJob:
    """Keeps the hourly table and the current state table up to date.

    JSON parsing is the expensive step, so one query decodes the messages into a log of readings, and
    the other queries consume that log. ``folder`` holds the log (``readings``), the readings with no
    station key (``quarantine``) and the checkpoints. Restarting with the same folder resumes without
    losing or double-counting a reading. The log also has the ``STATION_READINGS`` columns, so the
    monitors and the repair jobs can read it.

    Without a ``watermark``, a reading of any age updates its hourly aggregate. With one, readings
    excluded from the hourly aggregates are written to the ``diverted`` log.
    """

    hourly: Table
    state: Table
    folder: str
    watermark: str | None = None
    console: bool = False

    def log(self, name: str, schema: StructType = OBSERVATION_SCHEMA) -> AppendOnlyLog:
        """Return the job's ``readings``, ``quarantine`` or ``diverted`` log."""
        return AppendOnlyLog(self.hourly.spark, f"{self.folder}/{name}", schema)

    def start(
        self, messages: DataFrame, triggers: Triggers = Triggers()
    ) -> list[StreamingQuery]:
        """Start all queries, or none if any fails to start. The decoding query is first in the result."""
        return start_all(self._start_each(messages, triggers))

    def _start_each(
        self, messages: DataFrame, triggers: Triggers
    ) -> Iterator[StreamingQuery]:
        checkpoint_root = f"{self.folder}/checkpoints"
        yield start_reading_log(
            messages,
            self.log("readings", ORDERED_OBSERVATION_SCHEMA),
            f"{checkpoint_root}/readings",
        )
        readings = self.log("readings").stream()
        if self.watermark:
            sinks = self.hourly, self.log("diverted", DIVERTED_OBSERVATION_SCHEMA)
            yield start_watermarked_hours(
                readings,
                *sinks,
                f"{checkpoint_root}/hourly",
                triggers.hourly,
                self.watermark,
            )
        else:
            yield start_hourly_means(
                readings, self.hourly, f"{checkpoint_root}/totals", triggers.hourly
            )
        yield stream_replace(
            latest_status(readings, ARRIVAL_ORDER),
            self.state,
            f"{checkpoint_root}/state",
            triggers.state,
        )
        yield stream_append(
            readings.filter(~has_station_key()),
            self.log("quarantine"),
            f"{checkpoint_root}/quarantine",
        )
        if self.console:
            yield stream_preview(readings, f"{checkpoint_root}/console")
