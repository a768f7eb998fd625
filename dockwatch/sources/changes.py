"""Change sets that a stream has written to a Parquet table but that aren't compacted into its day partitions yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import files
from dockwatch.operators.keyed import get_latest_per_key
from dockwatch.schemas import INT, TableSpec


class ChangeSets:
    """Change sets stored in ``version=N`` folders, one per micro-batch since the last compaction.

    A ``_PENDING`` marker flags a version as not yet merged. After a compaction, version numbers
    restart and the folders are overwritten, so the folder count stays bounded.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self._spark = spark
        self._folder = folder
        self._spec = spec.extended(f"{spec.name}_changes", version=INT)

    def pending(self) -> list[int]:
        """Return the versions that haven't been merged yet, oldest first."""
        versions = sorted(
            int(name.partition("=")[2])
            for name in files.list_data_names(self._spark, self._folder)
        )
        return [
            version
            for version in versions
            if files.exists(self._spark, f"{self._path(version)}/_PENDING")
        ]

    def add(self, df: DataFrame) -> int:
        """Write the rows as a new pending version and return its number."""
        version = max(self.pending(), default=0) + 1
        versioned_df = self._spec.conform(df.withColumn("version", F.lit(version)))
        versioned_df.write.mode("overwrite").parquet(self._path(version))
        files.create_marker(self._spark, f"{self._path(version)}/_PENDING")
        return version

    def read(self, versions: list[int]) -> DataFrame:
        """Return the latest row for each key across the given versions."""
        df = self._scan(versions)
        return (
            get_latest_per_key(df, self._spec.keys, ["version"])
            if len(versions) > 1
            else df
        ).drop("version")

    def keys(self, versions: list[int]) -> DataFrame:
        """Return the key columns of the given versions. A key appears once for each version that changes it."""
        return self._scan(versions).select(*self._spec.keys)

    def retire(self, versions: list[int]) -> None:
        """Mark the versions as merged. Pass them oldest first, so an interruption never restores a stale row."""
        for path in map(self._path, versions):
            files.move(self._spark, f"{path}/_PENDING", f"{path}/_MERGED")

    def _scan(self, versions: list[int]) -> DataFrame:
        return self._spark.read.schema(self._spec.schema).parquet(
            *map(self._path, versions)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"
