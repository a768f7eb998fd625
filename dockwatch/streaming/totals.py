"""Incremental aggregates that accept arbitrarily late rows without unbounded executor state.

Spark's state store would keep a row for every key it has ever seen. Instead, the running sums are
stored in a table partitioned by day, and each batch reads and writes only the keys it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.scratch import materialize
from dockwatch.sources.parquet import ParquetTable
from dockwatch.sources.tables import Table
from dockwatch.streaming.handover import get_or_compute_changes
from dockwatch.streaming.sinks import for_each_batch


@dataclass(frozen=True)
class AdditiveAggregate:
    """An aggregate defined by per-key ``sums`` that are additive across batches, and ``ratios`` between those sums."""

    sums: Callable[[DataFrame], DataFrame]
    ratios: Mapping[str, tuple[str, str]]

    def finish(self, sums_df: DataFrame) -> DataFrame:
        """Add the ratio columns. A ratio is null if its denominator is zero or null."""
        return sums_df.withColumns(
            {name: F.try_divide(*operands) for name, operands in self.ratios.items()}
        )


def stream_totals(
    stream_df: DataFrame,
    aggregate: AdditiveAggregate,
    table: Table,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert the running aggregate for the keys in each batch."""
    keys = list(table.spec.keys)
    sums_schema = aggregate.sums(
        table.spark.createDataFrame([], stream_df.schema)
    ).schema
    sums_table = ParquetTable(
        table.spark,
        f"{checkpoint}/sums",
        replace(table.spec, name="sums", schema=sums_schema),
    )

    def compute_running_sums(batch_df: DataFrame) -> DataFrame:
        new_df = materialize(aggregate.sums(batch_df), "sums")
        stored_df = sums_table.read_days_of(new_df).join(new_df, keys, "left_semi")
        sum_exprs = (
            F.sum(name).alias(name) for name in new_df.columns if name not in keys
        )
        return new_df.unionByName(stored_df).groupBy(keys).agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums_df = get_or_compute_changes(
            batch_df, batch_id, checkpoint, compute_running_sums
        )
        sums_table.upsert_increment(sums_df)
        table.upsert_increment(aggregate.finish(sums_df))

    sums_table.prepare()
    table.prepare()
    return for_each_batch(stream_df, process_batch, checkpoint, trigger)
