"""Test helpers for generating synthetic corpora and reading the sample tables without Spark."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dockwatch.llm import tables
from dockwatch.schemas import LONG, TEXT, struct_of
from tests.support.rows import (
    assert_rows,
    make_df,
    normalize_arrow_table,
    collect_tuples,
)

SPECS = (
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.PAGES,
    tables.CONVERSATIONS,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\x00b\x1c\x85\xa0c",
    "É" * 70,
    "日本語 😀 " * 30,
    "x" * 5000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "target",
    "node",
    "row",
    "document",
    "found",
    "part",
    "n_words",
    "score",
    "spans",
    "a.b",
)


def generate_text(seed, num_words):
    """Generate synthetic text with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "né", "ra", "so", "tü", "vi", "wa", "zo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Randomly replace, delete or duplicate words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[generate_text(rng.random(), 1)], [], [words[position]] * 2]
        )
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, struct_of(doc_id=LONG, text=TEXT), rows)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables from tuples. Missing trailing values are null, and omitted tables are empty."""
    for spec in SPECS:
        records = [
            dict(zip(spec.columns, row)) for row in rows_by_table.get(spec.name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, Path(data_dir, f"{spec.name}.parquet"))
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples."""
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


def assert_matches(result_df, data_dir, sql):
    """Assert that a result's schema and rows match a DuckDB query over the documents table in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = normalize_arrow_table(connection.sql(sql).to_arrow_table())
    actual = normalize_arrow_table(result_df.toArrow())
    assert actual.schema == expected.schema
    assert_rows(actual, collect_tuples(expected))
