"""Append-only Parquet logs with exactly-once streaming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from dockwatch import files


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, limited to ``max_files`` files per micro-batch if given."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


class AppendOnlyLog:
    """An append-only Parquet folder, created if it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        files.create_directory(spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the log as a stream that picks up new files as they are added."""
        return create_file_stream_reader(self.spark, self.schema, max_files).parquet(
            self.path, recursiveFileLookup=True
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as its own folder. The write is atomic and idempotent across retries."""
        staging_path = f"{self.path}/_incoming"
        batch_path = f"{self.path}/batch={batch_id}"
        if not files.exists(self.spark, batch_path):
            df.select(*self.schema.names).write.mode("overwrite").parquet(staging_path)
            files.move(self.spark, staging_path, batch_path)
