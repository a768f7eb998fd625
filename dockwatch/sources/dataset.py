"""A folder of exported tables, and scratch tables for running jobs against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockwatch.operators.skew import repartition_if_skewed
from dockwatch.schemas import TableSpec
from dockwatch.scratch import new_scratch_path
from dockwatch.session import configure
from dockwatch.sources.logs import AppendOnlyLog
from dockwatch.sources.parquet import ParquetTable


class Dataset:
    """A read-only folder containing ``<table name>.parquet`` for each table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, spec: TableSpec) -> ParquetTable:
        """Open one of the dataset's tables for use as a job input."""
        return ParquetTable(self.spark, self._path(spec), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of one of the dataset's tables."""
        return (
            self.spark.read.schema(spec.schema)
            .parquet(self._path(spec))
            .select(*spec.columns)
        )

    def documents(self, spec: TableSpec) -> DataFrame:
        """Read a table of JSON documents, repartitioning it if skewed so that parsing uses every core."""
        return repartition_if_skewed(self.read(spec), spec.keys)

    def new_folder(self, label: str) -> str:
        """Return an unused path in shared scratch space."""
        return new_scratch_path(self.spark, label)

    def new_checkpoint(self) -> str:
        """Return an unused checkpoint location for a streaming query."""
        return self.new_folder("checkpoint")

    def new_log(self, schema: StructType) -> AppendOnlyLog:
        """Create an empty log in scratch space."""
        return AppendOnlyLog(self.spark, self.new_folder("log"), schema)

    def new_table(
        self, spec: TableSpec, initial_df: DataFrame | None = None
    ) -> ParquetTable:
        """Create a table in scratch space, populated from ``initial_df`` if given."""
        table = ParquetTable(self.spark, self.new_folder(spec.name), spec)
        if initial_df is not None:
            table.replace(initial_df)
        return table

    def working_copy(
        self, spec: TableSpec, extended: TableSpec | None = None
    ) -> ParquetTable:
        """Create a writable copy of one of the dataset's tables. Columns added by ``extended`` start as null."""
        target_spec = extended or spec
        return self.new_table(
            target_spec,
            self.spark.read.schema(target_spec.schema).parquet(self._path(spec)),
        )

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"
