"""Keyed tables stored as Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import files
from dockwatch.functions.times import as_utc, day_of
from dockwatch.operators.keyed import upsert_rows, upsert_day_partitions
from dockwatch.schemas import TableSpec
from dockwatch.scratch import staged
from dockwatch.session import temporary_setting
from dockwatch.sources.changes import ChangeSets
from dockwatch.sources.tables import TimeBound, Table

logger = logging.getLogger(__name__)

# Hashing a month of days into fewer buckets than this skews the write tasks.
_MIN_DAY_BUCKETS = 64

# A task reads up to four day files, whose rows may move to the previous or next day. Spark sorts the
# task's rows unless it is allowed a concurrent file writer for each of these days.
_OPEN_DAY_FILES = 16


class ParquetTable(Table):
    """A Parquet folder with one partition per day, or a single partition if it has no time column.

    A write changes only the partitions that it touches. Their new content is first saved beside the
    table, in ``<path>.dockwatch-staged``, so the next job can finish a write that was stopped. Plain
    Parquet files are readable too, and take this layout at their first write.

    A few frozen station clocks make a micro-batch touch weeks of history. Streams therefore
    append their rows to ``_changes``, which :meth:`read` lays over the days, and the days are
    rewritten once every ``compact_every`` batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, compact_every: int = 12
    ) -> None:
        super().__init__(spark, spec)
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        self._partition = "day" if spec.time_column else "part"
        self._changes = ChangeSets(spark, f"{self.path}/_changes", spec)
        self._staged = f"{self.path}.dockwatch-staged"
        self._content_checked = False

    def read(self, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
        stored_df = self._files(self.path)
        if "day" in stored_df.columns:
            if start is not None:
                stored_df = stored_df.filter(F.col("day") >= as_utc(start).date())
            if end is not None:
                stored_df = stored_df.filter(
                    F.col("day") <= (as_utc(end) - timedelta.resolution).date()
                )
        return self._between(self._with_changes(stored_df), start, end)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with ``df``, pruning all other day partitions."""
        return self._with_changes(
            self._folders(self._partitions_of(df) if self._entries() else None)
        )

    def upsert(self, df: DataFrame) -> None:
        self.compact()
        if self._entries():
            with staged(self.spec.conform(df)) as updates:
                self._merge(updates)
        else:
            self._merge(self.spec.conform(df))

    def upsert_increment(self, df: DataFrame) -> None:
        self.prepare()
        if self._changes.add(df) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        self.prepare()
        if pending_versions := self._changes.pending():
            self._merge(self._changes.read(pending_versions))
            self._changes.retire(pending_versions)

    def replace(self, df: DataFrame, grouped_by_day: bool = False) -> None:
        self.compact()
        self._overwrite(
            self.spec.conform(df), self._stored_partitions(), grouped_by_day
        )

    def supersede(self, old_df: DataFrame, new_df: DataFrame) -> None:
        self.compact()
        new_df = self.spec.conform(new_df)
        keys = list(self.spec.keys)
        affected_partitions = (
            self._partitions_of(new_df.unionByName(self.spec.conform(old_df)))
            if self._entries()
            else None
        )
        self._overwrite(
            upsert_rows(
                self._scan(affected_partitions).join(old_df, keys, "left_anti"),
                new_df,
                keys,
            ),
            emptying=affected_partitions,
        )

    def expire(self, cutoff_date: date) -> None:
        self.compact()
        self._empty(self._partitions_of(self.read(end=cutoff_date)))

    def prepare(self) -> None:
        """Create the folder, complete any interrupted write, and migrate unpartitioned files."""
        if files.exists(self.spark, f"{self._staged}/_PENDING"):
            logger.warning("Completing a stopped write of %s", self.path)
            self._apply_staged()
        if not self._content_checked:
            self._refuse_foreign_content()
            files.create_directory(self.spark, self.path)
            if not self._is_partitioned():
                self._overwrite(self._scan())
            self._content_checked = True

    # Reading

    def _scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self._folders(partitions).drop(self._partition)

    def _folders(self, partitions: Iterable[str] | None) -> DataFrame:
        df = self._files(self.path)
        if partitions is not None:
            df = df.filter(F.col(self._partition).cast("string").isin(list(partitions)))
        return df

    def _files(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(path)

    def _with_changes(self, stored_df: DataFrame) -> DataFrame:
        base_df = stored_df.drop(self._partition)
        if pending_versions := self._changes.pending():
            changes = self._changes.read(pending_versions)
            if "day" in stored_df.columns and self.spec.time_column in self.spec.keys:
                return upsert_day_partitions(
                    stored_df,
                    changes,
                    self._changes.keys(pending_versions),
                    self.spec.time_column,
                )
            return (
                upsert_rows(base_df, changes, self.spec.keys, self.spec.time_column)
                if self._entries()
                else changes
            )
        return base_df

    def _entries(self) -> list[str]:
        return files.list_data_names(self.spark, self.path)

    def _stored_partitions(self) -> set[str]:
        return {name.partition("=")[2] for name in self._entries()}

    def _is_partitioned(self) -> bool:
        return all(name.startswith(f"{self._partition}=") for name in self._entries())

    def _partition_value(self) -> Column:
        return day_of(self.spec.time_column) if self.spec.time_column else F.lit("all")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. There is at most one per calendar day."""
        if not self.spec.time_column:
            return set() if df.isEmpty() else {"all"}
        days = df.select(self._partition_value().alias("day")).distinct()
        return {day for (day,) in days.select(F.col("day").cast("string")).collect()}

    # Writing

    def _merge(self, df: DataFrame) -> None:
        if self._entries():
            stored_df = self._scan(
                self._partitions_of(df) if self.spec.time_column else None
            )
            df = upsert_rows(stored_df, df, self.spec.keys, self.spec.time_column)
        self._overwrite(df)

    def _overwrite(
        self,
        df: DataFrame,
        emptying: set[str] | None = None,
        grouped_by_day: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``emptying`` that receive no rows."""
        if not self._entries():
            self._write(df)
            return
        if grouped_by_day:
            self._stage_in_day_folders(df)
        else:
            df.write.mode("overwrite").parquet(self._staged)
        files.create_marker(self.spark, f"{self._staged}/_PENDING")
        self._apply_staged()
        if emptying:
            self._empty(emptying - self._partitions_of(self._files(self._staged)))

    def _stage_in_day_folders(self, df: DataFrame) -> None:
        writer = df.withColumn(
            self._partition, self._partition_value()
        ).write.partitionBy(self._partition)
        with temporary_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_DAY_FILES
        ):
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
                self._staged
            )

    def _apply_staged(self) -> None:
        self._write(self._files(self._staged))
        files.move(self.spark, f"{self._staged}/_PENDING", f"{self._staged}/_APPLIED")

    def _write(self, df: DataFrame) -> None:
        already_partitioned = self._partition in df.columns
        df = df.select(
            *self.spec.columns, self._partition_value().alias(self._partition)
        )
        if self.spec.time_column and not already_partitioned:
            num_buckets = max(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                _MIN_DAY_BUCKETS,
            )
            # Unlike a repartition, a rebalance splits a large day across multiple tasks.
            df = df.hint("rebalance", num_buckets, self._partition)
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if self._is_partitioned() else "static"
        )
        writer.mode("overwrite").partitionBy(self._partition).parquet(self.path)

    def _empty(self, partitions: Iterable[str]) -> None:
        empty_df = self._scan().limit(0)
        for partition in sorted(partitions):
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._partition}={partition}"
            )

    def _refuse_foreign_content(self) -> None:
        """Validate the existing layout and columns, so that a mistyped path doesn't overwrite unrelated data."""
        entries = self._entries()
        if self._is_partitioned() and not (entries and self._scan().inputFiles()):
            return
        is_single_file = self.path.endswith(".parquet") and entries == [
            self.path.rpartition("/")[2]
        ]
        if (
            is_single_file
            or self._is_partitioned()
            or all(name.startswith("part-") for name in entries)
        ):
            columns = set(self.spark.read.parquet(self.path).columns) - {
                self._partition
            }
            if set(self.spec.keys) <= columns <= set(self.spec.columns):
                return
        raise ValueError(
            f"{self.path} holds something other than a {self.spec.name} table"
        )
