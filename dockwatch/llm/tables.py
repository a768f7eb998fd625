"""Corpus table definitions and helpers for reading them from a directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockwatch.schemas import INT, LONG, TEXT, TableSpec, struct_of
from dockwatch.session import configure
from dockwatch.sources.dataset import Dataset

DOCUMENTS = TableSpec(
    "documents",
    struct_of(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    ("doc_id",),
)
LABELS = TableSpec(
    "labels", struct_of(doc_id=LONG, quality=INT, toxic=INT), ("doc_id",)
)
BENCHMARK = TableSpec("benchmark", struct_of(item_id=LONG, text=TEXT), ("item_id",))
PAGES = TableSpec("pages", struct_of(page_id=LONG, url=TEXT, html=TEXT), ("page_id",))
CONVERSATIONS = TableSpec(
    "conversations",
    struct_of(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
    ("conv_id", "turn"),
)

# Spark's default 64 MB Arrow batches are copied several times between the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply :func:`~dockwatch.session.configure` and reduce the Arrow batch size unless it was set explicitly."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return configure(spark)


def open_corpus(spark: SparkSession, corpus_dir: str) -> Dataset:
    """Open a directory containing ``<table name>.parquet`` for each table."""
    return Dataset(prepare_session(spark), corpus_dir)
