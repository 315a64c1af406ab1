"""Rule-based text quality filters. Metrics are computed once per text, and each failed rule sets one bit in a bitmask.

A policy is a mask over those bits. Changing the policy or measuring a rule's impact takes only bitwise operations on
the stored metrics table, without rescanning the text. Most thresholds follow Rae et al. (2021).
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    create_map,
    expr,
    lit,
    posexplode,
    shiftleft,
    struct,
    try_element_at,
    when,
)

from lanewise.llm.corpus import annotate, sanitize_text
from lanewise.sources.tables import ParquetTable

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_upper",
    "n_top_word",
)
# A rule's position is its bit index in stored metrics tables, so new rules must be appended.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_upper > 50 * word_chars",
    "stuffed_word": "100 * n_top_word > 30 * n_words",
    "too_long": "n_words > 100000",
}
_SYMBOLS, _SPACE, _UPPER = (
    b"#*$%&|<>",
    string.whitespace.encode(),
    string.ascii_uppercase.encode(),
)
_NOT_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and code not in _SPACE
)


def rules_to_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


BASE_POLICY, CURRENT_POLICY = "v1", "v2"
POLICIES = {
    "v1": rules_to_mask(["too_short", "repeated_phrases"]),
    "v2": rules_to_mask(set(RULES) - {"too_long"}),
    "v2-no-books": rules_to_mask(RULES),
}


def _count_repeat_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_covered = 0
    prev_end = 0
    if len(counts) < len(trigrams):
        for start in [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]:
            n_covered = n_covered + start + 3 - max(start, prev_end)
            prev_end = start + 3
    return n_covered


def _measure(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (
        len(words),
        len(text) - count_chars(_SPACE),
        count_chars(_SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(data.translate(None, _NOT_LETTERS).split()),
        count_chars(_UPPER),
        max(Counter(words).values(), default=0),
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` columns and the ``failed_rules`` bitmask to every row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words covered by
    a repeated trigram. Non-ASCII characters always count as letters and never as uppercase.

    Texts are never truncated. Null or empty text has all-zero metrics and fails only ``too_short``. Rows are
    evaluated independently, so duplicates and null ids have no effect, and empty input yields empty output.
    Other columns pass through; those with the same name as an output column are replaced.
    """
    metrics_df = annotate(
        docs,
        _measure,
        ", ".join(f"{name} long" for name in MEASUREMENTS),
        sanitize_text(),
    )
    bits = [
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics_df.withColumn("failed_rules", reduce(add, bits))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the metrics and failed rules of each ``doc_id``, and read it back."""
    return ParquetTable(path).replace(
        with_quality_metrics(docs.select("doc_id", "text")).drop("text")
    )


def passes_policy(policy: str = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for metrics rows that pass every rule in the policy."""
    return col("failed_rules").bitwiseAND(POLICIES[policy]) == 0


def deciding_rule(policy: str = CURRENT_POLICY) -> Column:
    """Return the name of the only policy rule that a metrics row fails, or null if it fails none or several."""
    rule_by_mask = create_map(
        *[lit(value) for rule in RULES for value in (rules_to_mask([rule]), rule)]
    )
    return try_element_at(
        rule_by_mask.cast("map<long, string>"),
        col("failed_rules").bitwiseAND(POLICIES[policy]),
    )


def filter_by_policy(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Return the documents that pass the policy, unchanged. Null and empty texts are always rejected."""
    metrics_df = with_quality_metrics(
        docs.select(struct("*").alias("document"), "text")
    )
    return metrics_df.where(passes_policy(policy)).select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: str = CURRENT_POLICY
) -> DataFrame:
    """Compute each rule's impact under a policy from the counts of distinct ``failed_rules`` masks.

    ``n_failed`` counts the documents that fail the rule, and ``n_decided`` those of them that fail no other policy
    rule: they pass if it is dropped and are rejected if it is added. ``words_decided`` is their total word count, and
    ``fails_with`` is the mask of all rules that ever fail together with it. Empty input yields no rows.
    """
    mask_counts = metrics_df.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    per_rule_df = mask_counts.select(
        "*", posexplode(lit(list(RULES))).alias("position", "rule")
    )
    bit = expr("shiftleft(1L, position)")
    failed_rules = col("failed_rules")
    other_failures = failed_rules.bitwiseAND(bitwise_not(bit))
    fails_rule = failed_rules.bitwiseAND(bit) != 0
    is_deciding = fails_rule & (other_failures.bitwiseAND(POLICIES[policy]) == 0)
    return per_rule_df.groupBy(
        "rule", (bit.bitwiseAND(POLICIES[policy]) != 0).alias("in_policy")
    ).agg(
        F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("n_failed"),
        F.sum(when(is_deciding, col("documents")).otherwise(0)).alias("n_decided"),
        F.sum(when(is_deciding, col("words")).otherwise(0)).alias("words_decided"),
        bit_or(when(fails_rule, other_failures).otherwise(0)).alias("fails_with"),
    )
