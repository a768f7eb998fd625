"""Test that blocks are evenly partitioned and stay bounded in size when one row is heavily duplicated."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockwatch.llm import jaccard, repeats
from dockwatch.llm.blocks import CorpusBlocks
from tests.llm.support import documents, apply_random_edits, generate_text
from tests.support.rows import assert_rows, collect_tuples

SMALL_BLOCK_BYTES = 40_000
HOT = generate_text("hot", 60)
LONELY = generate_text("lonely", 30)
OTHER_ROWS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 300)]
NULL_ROWS = [(None, None)] * 4096
ROWS = [
    (1, apply_random_edits(HOT, 1, 1)),
    *[(2, HOT)] * 4100,
    *[(3, LONELY)] * 2,
    *NULL_ROWS,
    *OTHER_ROWS,
]


def test_blocks_are_evenly_distributed_across_partitions(spark):
    blocks = CorpusBlocks(documents(spark, OTHER_ROWS), block_bytes=4000)
    block_ids_df = blocks.map(
        lambda block_id, _: pa.table({"block": [block_id]}), "block long"
    )
    partition_counts = Counter(block_ids_df.select(F.spark_partition_id()).collect())
    assert (
        len(partition_counts) == 8
        and max(partition_counts.values()) - min(partition_counts.values()) <= 1
    )


def test_heavily_duplicated_row_does_not_exceed_block_size(spark):
    def measure_block(_, block):
        return pa.table(
            {
                "bytes": [block["text"].nbytes],
                "copies": [sum(block["copies"].to_pylist())],
            }
        )

    blocks = CorpusBlocks(documents(spark, ROWS), SMALL_BLOCK_BYTES)
    sizes, copies = zip(
        *collect_tuples(blocks.map(measure_block, "bytes long, copies long"))
    )
    assert max(sizes) < SMALL_BLOCK_BYTES and sum(copies) == len(ROWS)


@pytest.mark.parametrize(
    "operator",
    [
        repeats.remove_repeated_bytes,
        repeats.remove_repeated_words,
        jaccard.similarity_components,
    ],
)
def test_collapsing_duplicate_rows_does_not_change_results(spark, operator):
    df = documents(spark, ROWS)
    collapsed = operator(df, block_bytes=10 * SMALL_BLOCK_BYTES).collect()
    baseline = operator(df).collect()
    assert len(collapsed) == len(ROWS) and Counter(map(repr, collapsed)) == Counter(
        map(repr, baseline)
    )


def test_deduplication_keeps_one_copy_of_heavily_duplicated_row(spark):
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, ROWS[1:]), block_bytes=10 * SMALL_BLOCK_BYTES
    )
    assert_rows(deduplicated_df, [(2, HOT), (3, LONELY), *NULL_ROWS, *OTHER_ROWS])
