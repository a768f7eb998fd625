"""Tests for size-limited, hash-based sampling."""

import pytest
from pyspark.sql import functions as F

from dockwatch.llm.sampling import sample_by_hash


@pytest.mark.parametrize("total", [0, 3, 5000])
def test_samples_lowest_hashes_regardless_of_partitioning(spark, total):
    df = spark.range(total)
    assert (
        sample_by_hash(df.repartition(5), 20, "id").collect()
        == df.orderBy(F.xxhash64("id")).collect()[:20]
    )
