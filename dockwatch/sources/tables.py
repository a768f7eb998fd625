"""The storage-agnostic table interface used by jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.times import within
from dockwatch.schemas import TableSpec

TimeBound = date | datetime | None


class Table(ABC):
    """A stored table with one row per key and one writer at a time.

    Rows passed to a write must have unique, non-null keys. All writes are idempotent.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(self, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
        """Read the rows whose time column is between ``start`` (inclusive) and ``end`` (exclusive)."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Insert rows, fully replacing any stored row with the same key. Other rows are unchanged."""

    @abstractmethod
    def replace(self, df: DataFrame, grouped_by_day: bool = False) -> None:
        """Overwrite the table with ``df``. The existing data is preserved if computing ``df`` fails.

        ``grouped_by_day`` indicates that each task holds only a few days, so no shuffle by day is needed.
        """

    def upsert_increment(self, df: DataFrame) -> None:
        """Upsert a micro-batch. This variant of :meth:`upsert` is for small, frequent streaming writes."""
        self.upsert(df)

    def supersede(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows whose keys are in ``old_df``, and upsert ``new_df``."""
        raise NotImplementedError(f"{type(self).__name__} can't take out rows")

    def expire(self, cutoff_date: date) -> None:
        """Delete all rows dated before ``cutoff_date``."""
        raise NotImplementedError(f"{type(self).__name__} can't take out rows")

    def prepare(self) -> None:
        """Prepare the table for a job that will both read and write it."""

    def compact(self) -> None:
        """Complete any work deferred by :meth:`upsert_increment`."""

    def _between(self, df: DataFrame, start: TimeBound, end: TimeBound) -> DataFrame:
        if start is not None or end is not None:
            df = df.filter(within(F.col(self.spec.time_column), start, end))
        return df.select(*self.spec.columns)
