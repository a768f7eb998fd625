"""Evaluate text quality rules and record the failures in a bitmask.

Scanning the texts is the expensive part, so :func:`evaluate_rules` does it once and records every
metric and one bit per failed rule. Policies and ablations are then bitwise operations on these
results and never read the text. Everything here is a Spark expression, and only ablations shuffle.

Null or blank text has no words and fails only ``too_few_words``; long texts are never truncated.
Rows are processed independently, so duplicate rows and null ids are preserved and empty input gives
an empty result. Added columns overwrite input columns of the same name, and all others pass through.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW_WORDS = 5

# Lowercase Latin-1 letters. Listed individually in a character class, they match with one table lookup, unlike ranges.
_COMMON_LETTERS = "".join(filter(str.islower, map(chr, range(256))))

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """A failure condition as a SQL predicate on the metrics. Stored results rely on its bit, so never reuse bits."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * word_chars"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
    Rule(7, "tiny_vocabulary", "n_distinct_words * n_distinct_words < n_words"),
    Rule(8, "under_fifty_words", "n_words BETWEEN 10 AND 49"),
)


def build_rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return reduce(operator.or_, (bits[name] for name in names), 0)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable; add a new version to make changes."""

    version: str
    mask: int

    def keeps(self) -> Column:
        """Return a predicate on ``failed_rules`` that is true for rows passing this policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", build_rule_mask("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    BASE.mask
    | build_rule_mask(
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
        "tiny_vocabulary",
    ),
)
STRICT = Policy("strict-1", STANDARD.mask | build_rule_mask("under_fifty_words"))
POLICIES = (BASE, STANDARD, STRICT)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it in each lambda call."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by repeatedly doubling the hashed span. Fewer than two windows give an empty array."""

    def extend_hashes(hashes: Column, step: int, span: int) -> Column:
        def combine_with_shifted(current: Column) -> Column:
            shifted = F.slice(current, step + 1, F.size(current))
            return F.zip_with(
                current,
                shifted,
                lambda left, right: F.shiftleft(left, span).bitwiseXOR(right),
            )

        return _let(hashes, combine_with_shifted)

    hashes, span = F.transform(words, lambda word: F.xxhash64(word)), 1
    while span < REPEAT_WINDOW_WORDS:
        step = min(span, REPEAT_WINDOW_WORDS - span)
        hashes, span = extend_hashes(hashes, step, span), span + step
    n_windows = F.size(words) - (span - 1)
    return F.slice(hashes, 1, F.when(n_windows > 1, n_windows).otherwise(0))


def _count_words_in_repeated_windows(words: Column, hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Duplicates are found by sorting: first by hash to find candidates, then by their words to rule out collisions.
    """
    window_size = REPEAT_WINDOW_WORDS

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                F.lit(window_size), F.get(starts, index + 1) - start
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                return (key(entry) == key(F.get(sorted_entries, index - 1))) | (
                    key(entry) == key(F.get(sorted_entries, index + 1))
                )

            return F.filter(sorted_entries, is_duplicate)

        return _let(F.sort_array(entries), keep_adjacent_duplicates)

    def unpack_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, window_size), " ").alias("window"),
            start.alias("start"),
        )

    packed = F.transform(hashes, lambda value, start: F.shiftleft(value, 32) + start)
    candidates = F.transform(
        find_duplicates(packed, lambda entry: F.shiftright(entry, 32)), unpack_window
    )
    return _let(
        F.sort_array(
            find_duplicates(candidates, lambda entry: entry["window"])["start"]
        ),
        count_covered_words,
    )


def _with_quality_metrics(documents: DataFrame, text: Column) -> DataFrame:
    """Add a column for each of the :data:`QUALITY_METRICS`. ``text`` must not be null.

    Intermediate values get their own columns: Spark uses codegen for those, but interprets everything inside a lambda.
    """
    temp_cols = [
        f"_rule_{name}"
        for name in (
            "words",
            "lines",
            "unusual",
            "chars",
            "hashes",
            "repeats",
            "measured",
        )
    ]
    (
        words,
        lines,
        uncommon_chars,
        word_chars,
        hashes,
        has_duplicate_hashes,
        metrics_struct,
    ) = map(F.col, temp_cols)
    # Splitting on a single literal character avoids the regex engine. Few texts contain these other whitespace characters.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\v\f\r", text
    )
    normalized = F.replace(
        F.when(uncommon_chars.rlike(r"\s"), normalized).otherwise(text),
        F.lit("\n"),
        F.lit(" "),
    )
    split_exprs = {
        "_rule_words": F.array_remove(F.split(normalized, " "), ""),
        "_rule_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    metric_exprs = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(uncommon_chars, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            has_duplicate_hashes, _count_words_in_repeated_windows(words, hashes)
        ).otherwise(0),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars
        - F.regexp_count(uncommon_chars, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": F.regexp_count(uncommon_chars, F.lit(r"\p{Lu}")),
    }
    uncommon_chars_expr = F.regexp_replace(text, rf"[{_COMMON_LETTERS}\x20\n]+", "")
    return (
        # Start with a generator, or Spark would compute a local table's metrics on one thread during query planning.
        documents.withColumn("_rule_unusual", F.explode(F.array(uncommon_chars_expr)))
        .withColumns(split_exprs)
        .withColumn("_rule_chars", F.length(F.concat_ws("", words)))
        .withColumn(
            "_rule_hashes",
            _let(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes),
        )
        .withColumn("_rule_repeats", F.size(F.array_distinct(hashes)) < F.size(hashes))
        .withColumn(
            "_rule_measured",
            F.struct(
                *(
                    metric_exprs[name].cast("long").alias(name)
                    for name in QUALITY_METRICS
                )
            ),
        )
        .drop(*QUALITY_METRICS)
        # Emitting the metrics from a generator blocks predicate pushdown on them, so they are computed only once.
        .select("*", F.inline(F.array(metrics_struct)))
        .drop(*temp_cols)
    )


def evaluate_rules(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`QUALITY_METRICS` of each full text and ``failed_rules``, a bitmask with one bit per failed rule."""
    flags = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0).cast("long")
        for rule in RULES
    )
    with_metrics = _with_quality_metrics(documents, F.coalesce(F.col(text), F.lit("")))
    return with_metrics.withColumn("failed_rules", reduce(operator.add, flags))


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the pass/fail flag ``kept`` and the ``policy`` version that produced it."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version)}
    )


def drop_rejected(
    documents: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the documents that pass the policy, with their original columns unchanged."""
    wrapped = documents.select(
        F.struct("*").alias("document"), F.col(text).alias("text")
    )
    return evaluate_rules(wrapped).filter(policy.keeps()).select("document.*")


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule under each policy. Empty input gives an empty result.

    ``n_failed`` counts the documents that fail the rule, and ``fails_with`` is a bitmask of the other rules
    that any of them fails. ``n_kept`` counts those that pass the policy. ``n_kept_if_toggled`` and
    ``words_kept_if_toggled`` count what would pass if the rule were removed, or added if it isn't ``enforced``.
    """
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in RULES
    ]
    failed_rules = F.col("failed_rules")
    policy_mask = F.col("mask")
    rule_flag = F.col("flag")
    fails_rule = failed_rules.bitwiseAND(rule_flag) != 0
    passes_toggled = failed_rules.bitwiseAND(policy_mask.bitwiseXOR(rule_flag)) == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts_by_mask.select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy(
            "policy", "rule", (policy_mask.bitwiseAND(rule_flag) != 0).alias("enforced")
        )
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            F.bit_or(
                F.when(fails_rule, failed_rules.bitwiseXOR(rule_flag)).otherwise(0)
            ).alias("fails_with"),
            sum_if("documents", failed_rules.bitwiseAND(policy_mask) == 0).alias(
                "n_kept"
            ),
            sum_if("documents", passes_toggled).alias("n_kept_if_toggled"),
            sum_if("words", passes_toggled).alias("words_kept_if_toggled"),
        )
    )
