"""Keyed tables in Cassandra."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.schemas import TableSpec
from dockwatch.scratch import staged
from dockwatch.sources.tables import TimeBound, Table


class CassandraTable(Table):
    """A table accessed through the Spark Cassandra connector, where every insert is an upsert.

    The connector JAR and ``spark.cassandra.connection.*`` settings come from the session. The
    DataFrame writer doesn't support row-level deletes, so use a Cassandra TTL to expire old rows.
    """

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(
        self, spark: SparkSession, keyspace: str, name: str, spec: TableSpec
    ) -> None:
        super().__init__(spark, spec)
        self.options = {"keyspace": keyspace, "table": name}

    def read(self, start: TimeBound = None, end: TimeBound = None) -> DataFrame:
        return self._between(
            self.spark.read.load(format=self.FORMAT, **self.options), start, end
        )

    def upsert(self, df: DataFrame) -> None:
        self.spec.conform(df).write.save(
            format=self.FORMAT, mode="append", **self.options
        )

    def replace(self, df: DataFrame, grouped_by_day: bool = False) -> None:
        options = self.options | {"confirm.truncate": "true"}
        with staged(self.spec.conform(df)) as staged_df:
            staged_df.write.save(format=self.FORMAT, mode="overwrite", **options)
