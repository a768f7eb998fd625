"""Console output for previewing a job's results."""

from __future__ import annotations

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Print the first ``num_rows`` rows without truncation."""
    df.show(num_rows, truncate=False)
