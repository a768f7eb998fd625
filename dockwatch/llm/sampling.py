"""Size-limited sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes.

    With a plain sort and limit, every partition would emit ``max_rows`` rows. Counting first gives a
    hash threshold that filters the whole table down to about twice ``max_rows`` rows.
    """
    key_hash = F.xxhash64(*keys)
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )
