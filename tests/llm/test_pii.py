"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from dockwatch.llm import pii, queries
from dockwatch.llm.pii.labelers import extract_span_features
from dockwatch.llm.pii.model import estimate_reliabilities
from dockwatch.llm.pii.patterns import find_candidate_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows, collect_tuples

PII_CASES = {
    "Write to kim.lee@example.org today": "Write to [EMAIL] today",
    "or kim [at] example [dot] org": "or [EMAIL]",
    "Call (415) 555-0134 or +33 1 99 00 12 34": "Call [PHONE] or [PHONE]",
    "Visa 4111 1111 1111 1111, from 192.0.2.7": "Visa [CARD], from [IP]",
    "192.0.2.7 4111111111111111": "[IP] [CARD]",
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "It was signed by Maria Example and Dr. Sample.": "It was signed by [NAME] and [NAME].",
    "and lives at 12 Example Street now": "and lives at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "order 9999888877776665 has shipped",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "The United Nations met in New York at 12:30:45",
    "Natural Language Processing costs 1700000000 or 123456789",
    "version 300.1.2.3",
]


def passes_luhn(digits):
    return (
        sum(
            int(char)
            for position, digit in enumerate(digits[::-1])
            for char in str(int(digit) << position % 2)
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    def extract_digits(value):
        return re.sub(r"[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_on_random_text():
    rng = random.Random(8)
    parts = [
        *"@.-+() _aZé1079٣",
        "a@b.c",
        "1.2.",
        "255.0",
        "0256.",
        "4111111111111111",
        "+1 (",
        "555-0134",
    ]
    parts += ["x" * 215, "é" * 440, " " * 700]
    seen_kinds = set()
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        spans = find_candidate_spans(text)
        assert [span[:3] for span in spans if span.base] == find_reference_spans(
            text
        ), text
        seen_kinds |= {
            extract_span_features(text, span)[0] for span in spans if span.base
        }
    assert len(seen_kinds) == len(pii.BASE_KINDS)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "Aa ", "+1 ", "f:", "(at) "])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + " to kim@example.org"
    assert ("email", len(text) - 15, len(text), True) in find_candidate_spans(text)


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    votes = (
        labels
        * np.where(rng.random((20_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.8)
    )
    estimated, probabilities = estimate_reliabilities(
        votes, np.full(20_000, 1 / 20_000), np.zeros(20_000, bool)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.04)
    assert np.mean((probabilities > 0.5) == (labels[:, 0] > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (labels[:, 0] > 0)
    )


@pytest.mark.parametrize("corpus", ["own", "sample", "empty"])
def test_redacts_pii_without_false_positives(spark, sample, corpus):
    texts = [*PII_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    input_df = with_conflicting_columns(documents(spark, rows))
    training_dfs = {
        "own": input_df,
        "sample": spark.read.parquet(f"{sample}/documents.parquet"),
        "empty": input_df.limit(0),
    }
    redacted_df = pii.redact(input_df, pii.fit_span_model(training_dfs[corpus]))
    expected = [(doc_id, PII_CASES.get(text, text), "mine") for doc_id, text in rows]
    assert_rows(collect_tuples(redacted_df, "doc_id", "text", "spans"), expected)


def test_pii_spans_match_reference_on_sample(spark, sample):
    results_by_id = {
        row[0]: row[1:] for row in collect_tuples(queries.personal_data(spark, sample))
    }
    n_docs_with_secrets = 0
    for doc_id, text in read_rows(sample, "documents", "doc_id", "text"):
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        *counts, digest, spans = results_by_id.pop(doc_id)
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in pii.BASE_KINDS
        ]
        assert digest == sha256(",".join(base_spans))
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
        assert not spans or re.search(r"\d", text)
        n_docs_with_secrets += "secret:" in spans
    assert n_docs_with_secrets and not results_by_id
