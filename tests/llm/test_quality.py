"""Test document quality metrics against hand-computed values, reference SQL and human labels."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from lanewise.llm import quality, queries, sql
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    stored_rows,
    write_corpus,
)
from tests.support import assert_rows, data_folder, sorted_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLEAN_TEXT = make_random_text(1, 100)
# Synthetic documents, each paired with the quality rules it fails.
QUALITY_CASES = {
    1: (CLEAN_TEXT, []),
    2: (make_random_text(2, 49), ["too_short"]),
    3: (
        f"{make_random_text(3, 40)} {make_random_text(3, 40)}".replace("\n", " "),
        ["repeated_phrases"],
    ),
    4: (CLEAN_TEXT.replace(" ", "$$ "), ["symbols"]),
    5: (CLEAN_TEXT.replace("\n", " ") + "\nthe end" * 4, ["repeated_lines"]),
    6: (CLEAN_TEXT.upper(), ["shouting"]),
    7: (CLEAN_TEXT.upper().replace(" ", "## "), ["symbols", "shouting"]),
    8: (" ".join(str(10_000 + number) for number in range(60)), ["few_letters"]),
    9: (CLEAN_TEXT.replace(" ", " cheap "), ["stuffed_word"]),
    10: (" ".join(word * 4 for word in CLEAN_TEXT.split()), ["word_length"]),
}


def quality_documents(spark):
    return documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in QUALITY_CASES.items()],
        "n_words",
        "failed_rules",
        "document",
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c\na b c\n \n \nÉ|<x> y\r\na b c"),
        (2, "x x x x"),
        (3, "x x x"),
        (4, None),
    ]
    assert_rows(
        quality.with_quality_metrics(documents(spark, rows)).select(
            "doc_id", *quality.MEASUREMENTS
        ),
        [
            (1, 10, 16, 3, 4, 2, 9, 10, 0, 3),
            (2, 4, 4, 0, 1, 0, 4, 4, 0, 4),
            (3, 3, 3, 0, 1, 0, 0, 3, 0, 3),
            (4, *[0] * 9),
        ],
    )


def test_base_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é#",
        "<",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
        "\x0c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    expected = []
    for doc_id, text in enumerate(texts):
        words, lines = re.findall(WORD_PATTERN, text), text.split("\n")
        trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
        repeated = {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for n in range(3)
        }
        n_dup_lines = sum(
            bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        )
        expected.append(
            (
                doc_id,
                len(words),
                len("".join(words)),
                sum(map(text.count, "#<")),
                n_dup_lines,
                len(repeated),
            )
        )
    metrics_df = quality.with_quality_metrics(documents(spark, enumerate(texts)))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(actual_df, expected)


def test_each_rule_sets_its_own_bit(spark):
    expected = [
        (doc_id, quality.rules_to_mask(rules))
        for doc_id, (_, rules) in QUALITY_CASES.items()
    ]
    assert_rows(
        quality.with_quality_metrics(quality_documents(spark)).select(
            "doc_id", "failed_rules"
        ),
        expected,
    )


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    quality.with_quality_metrics(quality_documents(spark)).select(
        "doc_id", "n_words", "failed_rules"
    ).write.parquet(f"{tmp_path}/ledger")
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert [
        metrics_df.where(quality.passes_policy(policy)).count()
        for policy in ("v1", "v2")
    ] == [8, 1]
    ablations = {
        row[0]: row[1:]
        for row in sorted_rows(
            quality.compute_rule_ablations(metrics_df).drop("words_decided")
        )
    }
    assert ablations["symbols"] == (True, 2, 1, quality.rules_to_mask(["shouting"]))
    assert ablations["too_long"] == (False, 0, 0, 0)
    assert_rows(
        quality.compute_rule_ablations(metrics_df, "v1")
        .where("rule = 'symbols'")
        .select("in_policy", "n_decided"),
        [(False, 2)],
    )


def test_passing_documents_are_unchanged(spark):
    assert_rows(
        quality.filter_by_policy(quality_documents(spark)),
        sorted_rows(quality_documents(spark).where("doc_id = 1")),
    )
    passing_df = quality.filter_by_policy(
        documents(spark, make_edge_case_rows())
    ).select("doc_id")
    assert_rows(passing_df, [(904,), (905,), (905,), (906,), (906,), (None,)])
    assert quality.compute_rule_ablations(
        quality.with_quality_metrics(documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("source", ["stored", "made up"])
def test_verdicts_match_reference_sql(spark, tmp_path, source):
    texts = [
        *(text for text, _ in QUALITY_CASES.values()),
        *(text for _, text in make_edge_case_rows()),
    ]
    data_dir, glob_suffix = data_folder("sf0.01"), ""
    if source == "made up":
        data_dir = write_corpus(
            spark,
            tmp_path,
            "documents",
            [{"doc_id": n, "text": t} for n, t in enumerate(texts)],
        )
        glob_suffix = "/*.parquet"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet{glob_suffix}'"
        )
        assert_rows(
            queries.quality_verdicts(spark, data_dir),
            connection.sql(sql.QUALITY_VERDICTS).fetchall(),
        )


def test_verdicts_agree_with_human_labels(spark):
    labels = {row["doc_id"]: row["quality"] for row in stored_rows("labels", "sf0.01")}
    verdicts = (
        queries.quality_verdicts(spark, data_folder("sf0.01"))
        .where("NOT base_failed")
        .collect()
    )
    good_passed, bad_passed = (
        [row.kept for row in verdicts if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_passed) >= 0.99 * len(good_passed) and sum(bad_passed) <= 0.1 * len(
        bad_passed
    )
