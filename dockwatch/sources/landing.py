"""Reader for the landing zone, where a poller saves each raw response as a separate file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dockwatch.schemas import TableSpec


def read_landing_files(
    spark: SparkSession, folder: str, spec: TableSpec, streaming: bool = False
) -> DataFrame:
    """Read response files as rows of ``FEED_RESPONSES`` or ``FORECAST_RESPONSES``.

    Each file is named ``<response_id>.json`` and its content becomes ``body``. The other columns
    come from ``name=value`` partition folders, with timestamps as epoch seconds::

        run_at=1705320000/city=grandville/17.json
    """
    partition_fields = [
        field for field in spec.schema if field.name not in ("response_id", "body")
    ]
    timestamp_columns = [
        field.name for field in partition_fields if field.dataType == TimestampType()
    ]
    schema = StructType([StructField("body", StringType())])
    for field in partition_fields:
        schema.add(
            field.name,
            LongType() if field.name in timestamp_columns else field.dataType,
        )
    reader = spark.readStream if streaming else spark.read
    responses = reader.schema(schema).text(folder, wholetext=True)
    response_id = F.substring_index(F.col("_metadata.file_name"), ".", 1)
    columns = {
        "response_id": response_id,
        **{name: F.timestamp_seconds(name) for name in timestamp_columns},
    }
    return spec.conform(responses.withColumns(columns))
