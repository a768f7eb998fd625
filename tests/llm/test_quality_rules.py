"""Tests for quality rule evaluation, filtering policies and ablations. The low-quality texts are synthetic."""

import re

from pyspark.sql import functions as F

from dockwatch.llm import quality_rules, queries, sql
from dockwatch.llm.quality_rules import POLICIES, RULES, build_rule_mask
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import assert_rows, collect_tuples

CLEAN_TEXT = generate_text(1, 60)
FIVE_WORD_PHRASE = "uno dos tres cuatro cinco"

EXPECTED_FAILURES = {
    CLEAN_TEXT: (),
    f"{FIVE_WORD_PHRASE} {generate_text(2, 40)} {FIVE_WORD_PHRASE}": (),
    f"{FIVE_WORD_PHRASE} {generate_text(2, 39)}\n{FIVE_WORD_PHRASE}": (
        "repeated_passages",
        "under_fifty_words",
    ),
    generate_text(1, 10): ("under_fifty_words",),
    generate_text(1, 9): ("too_few_words",),
    None: ("too_few_words",),
    CLEAN_TEXT.replace(" ", " | "): ("many_symbols",),
    "\nnext\nback\n".join(generate_text(line, 6) for line in range(10)): (
        "repeated_lines",
    ),
    CLEAN_TEXT.replace(" ", "x" * 20 + " "): ("odd_word_length",),
    CLEAN_TEXT.replace(" ", "1234567 "): ("few_letters",),
    CLEAN_TEXT.upper(): ("mostly_capitals",),
    "again " * 60: ("repeated_passages", "tiny_vocabulary"),
}


def test_each_rule_sets_its_own_bit(spark):
    evaluated_df = quality_rules.evaluate_rules(
        with_conflicting_columns(documents(spark, enumerate(EXPECTED_FAILURES)))
    )
    assert_rows(
        collect_tuples(evaluated_df, "text", "failed_rules"),
        [(text, build_rule_mask(*names)) for text, names in EXPECTED_FAILURES.items()],
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f x a b c d e f",
        "a a a a a",
        "a a a a a a",
        "#1 <é>\n\n \n \nx\n#1 <é>\n#1 <é> \nx",
    ]
    evaluated_df = quality_rules.evaluate_rules(documents(spark, enumerate(texts)))
    metrics = collect_tuples(
        evaluated_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert metrics == [
        (0, 13, 13, 0, 0, 12),
        (1, 5, 5, 0, 0, 0),
        (2, 6, 6, 0, 0, 6),
        (3, 8, 17, 9, 2, 0),
    ]


def test_verdicts_match_reference_sql(spark, sample, tmp_path):
    rows = [
        *enumerate([*EXPECTED_FAILURES, *EDGE_CASE_TEXTS, generate_text(5, 2000) * 2]),
        (0, CLEAN_TEXT),
        (None, CLEAN_TEXT),
    ]
    for folder in (sample, write_corpus(tmp_path, documents=rows)):
        assert_matches(
            queries.quality_verdicts(spark, folder), folder, sql.QUALITY_VERDICTS
        )


def test_filter_preserves_columns_and_computes_metrics_once_without_udfs_or_shuffle(
    spark,
):
    long_text = generate_text(7, 200_000)
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, long_text),
        (2, None),
        (3, f"{long_text} {long_text}"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality_rules.drop_rejected(input_df)
    assert filtered_df.columns == input_df.columns
    assert_rows(
        collect_tuples(filtered_df, "doc_id", "n_words"),
        [(1, "mine"), (1, "mine"), (None, "mine")],
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_ablations_match_toggling_each_rule_in_each_policy(spark):
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, enumerate([*EXPECTED_FAILURES, CLEAN_TEXT]))
    )
    rows = collect_tuples(evaluated_df, "failed_rules", "n_words")
    expected = []
    for policy in POLICIES:
        for rule in RULES:
            rule_mask = 1 << rule.bit
            failure_masks = [mask for mask, _ in rows if mask & rule_mask]
            co_failure_mask = sum(
                1 << other.bit
                for other in RULES
                if any(mask >> other.bit & 1 for mask in failure_masks)
            )
            toggled_word_counts = [
                n_words
                for mask, n_words in rows
                if not mask & (policy.mask ^ rule_mask)
            ]
            n_passed = sum(not mask & policy.mask for mask, _ in rows)
            stats = (
                len(failure_masks),
                co_failure_mask - rule_mask,
                n_passed,
                len(toggled_word_counts),
                sum(toggled_word_counts),
            )
            expected.append(
                (policy.version, rule.name, bool(policy.mask & rule_mask), *stats)
            )
    assert_rows(quality_rules.compute_rule_ablations(evaluated_df), expected)


def test_standard_policy_agrees_with_sample_labels(spark, sample):
    rows = collect_tuples(
        queries.quality_verdicts(spark, sample), "doc_id", "base_failed", "kept"
    )
    verdicts = {row[0]: row[1:] for row in rows}
    labels = read_rows(sample, "labels", "doc_id", "quality")
    high_quality_passed = [
        verdicts[doc_id][1]
        for doc_id, quality in labels
        if quality == 1 and not verdicts[doc_id][0]
    ]
    low_quality_passed = [
        verdicts[doc_id][1] for doc_id, quality in labels if quality == 0
    ]
    assert sum(high_quality_passed) >= 0.99 * len(high_quality_passed) and sum(
        low_quality_passed
    ) <= 0.3 * len(low_quality_passed)


def test_splitting_and_counting_run_outside_lambdas_to_allow_codegen(spark):
    def collect_transform_sql(node):
        if node.nodeName() == "ArrayTransform":
            return node.sql()
        return "".join(
            collect_transform_sql(node.children().apply(i))
            for i in range(node.children().size())
        )

    texts = ["a, b c d e x a ,b c d e", "{a} , null , b y {a} , null , b"]
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, enumerate(texts)).repartition(1)
    )
    plan_node, interpreted_sql = evaluated_df._jdf.queryExecution().optimizedPlan(), ""
    while plan_node.children().size():
        interpreted_sql += "".join(
            collect_transform_sql(plan_node.expressions().apply(i))
            for i in range(plan_node.expressions().size())
        )
        plan_node = plan_node.children().head()
    assert not re.search("split|concat_ws|arrays_zip|array_distinct", interpreted_sql)
    assert collect_tuples(evaluated_df, "doc_id", "n_repeat_words") == [(0, 0), (1, 10)]


def test_window_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    window_hashes = quality_rules._window_hashes
    monkeypatch.setattr(
        quality_rules,
        "_window_hashes",
        lambda words: F.transform(window_hashes(words), lambda x: x % 2),
    )
    texts = ["a b c d e f x a\tb\vc\fd\re\nf", CLEAN_TEXT, "ab c d e f x a bc d e f"]
    evaluated_df = quality_rules.evaluate_rules(documents(spark, enumerate(texts)))
    assert collect_tuples(evaluated_df, "doc_id", "n_repeat_words") == [
        (0, 12),
        (1, 0),
        (2, 0),
    ]
    assert collect_tuples(
        evaluated_df.filter("doc_id = 0"), "n_words", "n_letters"
    ) == [(13, 13)]
