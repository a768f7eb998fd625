"""Quarantine tables that store rejected input for inspection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators.sensor_health import with_rejection_reason
from dockwatch.schemas import REJECTED_READINGS, TableSpec
from dockwatch.sources.parquet import ParquetTable, Table


class RejectedInputError(ValueError):
    """Raised when input is rejected in strict mode."""


@dataclass(frozen=True)
class Quarantine:
    """A folder with one table per type of rejected row. If ``strict``, any rejected row also fails the job."""

    spark: SparkSession
    folder: str
    strict: bool = False

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the quarantine table for ``spec``."""
        return ParquetTable(self.spark, f"{self.folder}/{spec.name}", spec)

    def add(self, spec: TableSpec, rejected_rows: DataFrame) -> None:
        """Idempotently upsert rejected rows into their quarantine table."""
        table = self.table(spec)
        table.upsert(rejected_rows)
        if self.strict and not rejected_rows.isEmpty():
            raise RejectedInputError(f"Some input was rejected; see {table.path}")


def validate_readings(
    readings: DataFrame, clean_table: Table, quarantine: Quarantine
) -> None:
    """Deduplicate readings, upsert valid ones into the clean table, and quarantine the rest with a reason."""
    flagged_readings = with_rejection_reason(readings)
    clean_table.upsert(flagged_readings.filter(F.col("reason").isNull()).distinct())
    quarantine.add(
        REJECTED_READINGS,
        flagged_readings.filter(F.col("reason").isNotNull()).distinct(),
    )
