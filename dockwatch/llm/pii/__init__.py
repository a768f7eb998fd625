"""PII detection and redaction using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus, and
the resulting labels train the final classifier. Strictly valid e-mail addresses, IPv4 addresses, card
numbers and international phone numbers are *base* spans, which are always reported.

A null text has no spans and stays null when redacted. Long texts are never truncated. Rows are
processed independently, so duplicate rows and null ids are preserved, and an empty input gives an
empty result. All columns pass through except those that a function replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.batches import with_derived_columns, decode_texts
from dockwatch.llm.pii.labelers import extract_span_features
from dockwatch.llm.pii.model import SpanModel
from dockwatch.llm.pii.patterns import BASE_KINDS, KINDS, find_candidate_spans

__all__ = ["BASE_KINDS", "KINDS", "SpanModel", "find_spans", "fit_span_model", "redact"]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit a model to all candidate spans. Only distinct feature vectors and their counts are collected to the driver."""

    def extract_features(column: pa.Array) -> list[list]:
        return [
            [
                [
                    extract_span_features(text, span)
                    for span in find_candidate_spans(text)
                ]
                for text in decode_texts(column)
            ]
        ]

    features = with_derived_columns(
        documents.select("text"),
        "text",
        "spans array<array<tinyint>>",
        extract_features,
        keep_source=False,
    )
    feature_counts = sorted(
        features.select(F.explode("spans").alias("span"))
        .groupBy("span")
        .count()
        .collect()
    )
    return SpanModel.fit(
        *(
            np.array([row[name] for row in feature_counts], np.int64)
            for name in ("span", "count")
        )
    )


def _detect_pii_spans(
    texts: Sequence[str], model: SpanModel, threshold: float
) -> list[list[dict]]:
    accepted = [[] for _ in texts]
    candidates = [
        (row, span)
        for row, text in enumerate(texts)
        for span in find_candidate_spans(text)
    ]
    if candidates:
        scores = model.scores(
            np.array(
                [extract_span_features(texts[row], span) for row, span in candidates]
            )
        )
        for (row, span), score in zip(candidates, scores):
            if score >= threshold:
                accepted[row].append(span._asdict() | {"score": score})
    return accepted


def find_spans(
    documents: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Replace ``text`` and any existing ``spans`` column with ``spans`` of ``(kind, start, end, base, score)``.

    Offsets are in code points. Spans are sorted in :data:`KINDS` order, then by start, and may overlap.
    """

    def detect_batch(column: pa.Array) -> list[list]:
        return [_detect_pii_spans(decode_texts(column), model, threshold)]

    schema = "spans array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"
    return with_derived_columns(
        documents, "text", schema, detect_batch, keep_source=False
    )


def redact(documents: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(column: pa.Array) -> list[pa.Array]:
        texts = decode_texts(column)
        detections = zip(texts, _detect_pii_spans(texts, model, threshold))
        redacted = pa.array(
            [redact_text(text, spans) if spans else None for text, spans in detections],
            column.type,
        )
        return [pc.coalesce(redacted, column)]

    return with_derived_columns(documents, "text", "text string", redact_batch)
