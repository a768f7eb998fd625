"""Test benchmark leak detection against brute-force alignment of every passage with every document."""

import random
import re

import numpy as np
import pytest

from dockwatch.llm import queries
from dockwatch.llm.decontamination import (
    BenchmarkIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
)
from dockwatch.llm.tables import BENCHMARK
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows, make_df, collect_tuples


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(map(ord, text)))
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        previous_costs, costs = costs, costs + 1
        costs[1:] = np.minimum(costs[1:], previous_costs[:-1] + (chars != ord(char)))
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def brute_force_matches(items, text, rule):
    for item_id, item in enumerate(normalize_text(item).strip() for item in items):
        size = min(len(item), rule.passage_chars)
        starts = [*range(0, len(item) - size, rule.stride), len(item) - size]
        edits = min(
            substring_edit_distance(item[start : start + size], normalize_text(text))
            for start in starts
        )
        if size >= rule.min_chars and edits <= rule.edits(size):
            yield item_id, edits


def add_typos(text, rng, count):
    chars = list(text)
    for index in range(count):
        position = (index * len(chars) // count + rng.randrange(6)) % len(chars)
        chars[position : position + 1] = rng.choice([["q"], [], [chars[position], "q"]])
    return "".join(chars)


@pytest.mark.parametrize(
    "rule",
    [
        LeakRule(),
        LeakRule(passage_chars=40, stride=25, error_rate=0.1, q=6, min_chars=12),
    ],
)
def test_index_finds_all_matches_within_edit_distance_threshold(rule):
    rng = random.Random(6)
    items = [generate_text(f"item {size}", size) for size in (2, 6, 11, 19)] + [
        "ba de " * 16,
        "?!",
    ]
    texts = []
    for seed in range(90):
        item = rng.choice(items[:5])
        leak = add_typos(
            item[rng.choice([0, 0, 0, 4]) :], rng, rng.randint(0, len(item) // 8)
        )
        texts.append(
            f"{generate_text(seed, seed % 4)} {rng.choice([leak, leak.upper()])}.\n{generate_text(-seed, seed % 3)}"
        )
    texts += [items[3][:50], items[3][50:], ""]
    actual = BenchmarkIndex(range(len(items)), items, rule).find(texts)
    expected = [list(brute_force_matches(items, text, rule)) for text in texts]
    assert [
        sorted((leak["item_id"], leak["edits"]) for leak in leaks) for leaks in actual
    ] == expected
    assert 20 < sum(map(bool, expected)) < 85


def test_locates_leak_in_long_repetitive_text():
    item = generate_text("item", 30)
    filler = "ba de " * 100_000
    index = BenchmarkIndex(
        [7, 8], [item, "ba de " * 3 + generate_text("other", 20)], LeakRule()
    )
    start = len(filler) + 4
    leak = {"item_id": 7, "start": start, "end": start + len(item), "edits": 0}
    assert index.find(["", f"{filler}😀 - {item}!"]) == [[], [leak]]


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="smaller q"):
        LeakRule(error_rate=0.2)


@pytest.mark.parametrize(
    "index_chars", [10_000, 150], ids=["one index", "several passes"]
)
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, index_chars):
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    benchmark_df = make_df(
        spark,
        BENCHMARK,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, first),
        (20, first),
        (None, f"{second} and {first}"),
    ]
    actual = find_leaks(
        with_conflicting_columns(documents(spark, rows)),
        benchmark_df,
        index_chars=index_chars,
    ).collect()
    assert len(actual) == len(rows) and {row["found"] for row in actual} == {"mine"}
    leaks = [(row.doc_id, leak.item_id) for row in actual for leak in row.leaks]
    assert_rows(leaks, [(20, 1), (20, 1), (None, 1), (None, None)])


def test_empty_benchmark_drops_no_rows(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert_rows(
        drop_contaminated(documents(spark, rows), make_df(spark, BENCHMARK, [])), rows
    )


def test_flags_sample_documents_containing_benchmark_text(spark, sample):
    items = [
        normalize_text(text).strip()
        for (text,) in read_rows(sample, "benchmark", "text")
    ]
    flagged = dict(
        collect_tuples(queries.benchmark_leaks(spark, sample), "doc_id", "contaminated")
    )
    for doc_id, text in read_rows(sample, "documents", "doc_id", "text"):
        text = normalize_text(text)
        if flagged[doc_id]:
            assert any(
                item[start : start + 40] in text
                for item in items
                for start in range(0, len(item) - 40, 10)
            )
        else:
            assert not any(item in text for item in items)
    assert any(flagged.values())
