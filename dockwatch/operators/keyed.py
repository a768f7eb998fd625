"""Deduplicate, upsert and filter rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.times import epoch_day

# Keys are hashed into buckets (cells), with a separate range for each day of a cycle. This caps the bucket count
# at about a million for any table size, and stops a high-volume day from saturating the buckets of nearby days.
_CYCLE_DAYS = 64
_CELLS_PER_DAY = 1 << 14

# Approximate limit on keys broadcast directly. This many keys use less memory than the full set of buckets.
_BROADCAST_KEYS = 1 << 16


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row in ``order``, including its null values.

    Tied rows must be exact duplicates. The last order column must be non-null; nulls sort first in the
    others. Using an aggregation reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        # Avoiding structs lets Spark use a hash aggregate instead of a sort aggregate.
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, order[0]).alias(name) for name in value_cols)
        )
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*keys).agg(latest_row.alias("last")).select(*keys, "last.*")


def upsert_rows(
    existing_df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time_column: str | None = None,
) -> DataFrame:
    """Return all updates plus the existing rows whose key has no update.

    If ``time_column`` is one of the keys, only existing rows that share a hash bucket with an update are
    shuffled. The key columns must then have the same types on both sides.
    """
    updated_keys = updates.select(*keys)
    if time_column not in keys:
        return existing_df.join(updated_keys, list(keys), "left_anti").unionByName(
            updates
        )
    candidate_df, unaffected_df = (
        _join_on_cells(existing_df, updated_keys, keys, time_column, how)
        for how in ("left_semi", "left_anti")
    )
    return (
        candidate_df.join(updated_keys, list(keys), "left_anti")
        .unionByName(unaffected_df)
        .unionByName(updates)
    )


def upsert_day_partitions(
    existing_df: DataFrame,
    updates: DataFrame,
    updated_keys: DataFrame,
    time_column: str,
) -> DataFrame:
    """Upsert into a table partitioned by ``day``, without scanning every partition twice.

    A stream updates many keys in recent partitions and few in older ones. Those few keys are broadcast,
    so only heavily updated days go through :func:`upsert_rows`. ``updated_keys`` may contain duplicates.
    """
    keys = updated_keys.columns
    day = epoch_day(time_column)
    key_counts = updated_keys.groupBy(day.alias("day")).agg(
        F.approx_count_distinct(F.xxhash64(*keys)).alias("size")
    )
    hot_days = _find_heavily_updated_days(dict(key_counts.dropna().collect()))

    def is_hot_day(day_number: Column) -> Column:
        return F.coalesce(day_number.isin(list(hot_days)), F.lit(False))

    in_hot_partition = is_hot_day(F.unix_date("day"))
    broadcast_keys = F.broadcast(updated_keys.filter(~is_hot_day(day)).distinct())
    unchanged_df = (
        existing_df.filter(~in_hot_partition)
        .drop("day")
        .join(broadcast_keys, keys, "left_anti")
    )
    # When a day has more updated keys than buckets, the prefilter excludes too few rows to justify a second scan.
    use_bucket_filter = min(hot_days.values(), default=0) <= _CELLS_PER_DAY
    merged_df = upsert_rows(
        existing_df.filter(in_hot_partition).drop("day"),
        updates,
        keys,
        time_column if use_bucket_filter else None,
    )
    return merged_df.unionByName(unchanged_df)


def _find_heavily_updated_days(key_counts: dict[int, int]) -> dict[int, int]:
    """Return days with more keys than buckets, or that exceed the broadcast limit when added smallest first."""
    days = sorted(key_counts, key=key_counts.get)
    cumulative_counts = dict(zip(days, accumulate(key_counts[day] for day in days)))
    return {
        day: count
        for day, count in key_counts.items()
        if count > _CELLS_PER_DAY or cumulative_counts[day] > _BROADCAST_KEYS
    }


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], time_column: str | None
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``. ``time_column`` reduces shuffling as in :func:`upsert_rows`."""
    candidate_df = (
        _join_on_cells(df, keys_df, keys, time_column, "left_semi")
        if time_column in keys
        else df
    )
    return candidate_df.join(keys_df.select(*keys), list(keys), "left_semi")


def _join_on_cells(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], time_column: str, how: str
) -> DataFrame:
    day = epoch_day(time_column)
    bucket_offset = F.pmod(
        F.xxhash64(day, *(name for name in keys if name != time_column)),
        F.lit(_CELLS_PER_DAY),
    )
    bucket_id = F.pmod(day, F.lit(_CYCLE_DAYS)) * _CELLS_PER_DAY + bucket_offset
    return df.join(
        F.broadcast(keys_df.select(bucket_id.alias("_cell")).distinct()),
        bucket_id == F.col("_cell"),
        how,
    )
