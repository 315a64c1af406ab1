"""Test multiset fingerprints against a reference implementation and check their algebraic properties."""

from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql.functions import col

from lanewise.llm import fingerprints, queries
from lanewise.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support import assert_rows, frame

LINES = [make_random_text(seed, 8).replace("\n", " ") for seed in range(200)]


def reference_fingerprint(text: str | None) -> list[int]:
    sums = [0] * 140
    for paragraph in filter(None, (text or "").split("\n")):
        words = struct.unpack(">16I", hashlib.sha512(paragraph.encode()).digest())
        signs = [
            1 if word >> bit & 1 else -1 for word in words[12:] for bit in range(32)
        ]
        sums = [total + value for total, value in zip(sums, [*words[:12], *signs])]
    return [total % 2 ** (32 if lane < 12 else 16) for lane, total in enumerate(sums)]


def evaluate(spark, left_text: str | None, right_text: str | None, build_expr):
    return (
        frame(spark, [(left_text, right_text)], "one string, other string")
        .select(build_expr(col("one"), col("other")))
        .first()[0]
    )


def test_edge_case_rows_match_reference_without_python_udfs(spark):
    rows = make_edge_case_rows()
    hashed_df = fingerprints.with_fingerprint(documents(spark, rows, "fingerprint"))
    assert_rows(
        hashed_df.select("doc_id", "fingerprint"),
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows],
    )
    assert hashed_df.where(
        fingerprints.from_hex(fingerprints.to_hex(hashed_df.fingerprint))
        != hashed_df.fingerprint
    ).isEmpty()
    assert "Python" not in hashed_df._jdf.queryExecution().executedPlan().toString()
    assert fingerprints.with_fingerprint(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "one, other, equal",
    [
        ("a\nb\n\nc", "c\na\nb\n", True),
        (None, "\n", True),
        ("a\na\nb", "a\nb", False),
        ("a b", "a  b", False),
        ("a\n" * 65536, "", False),
    ],
    ids=["order", "empty", "multiplicity", "spacing", "many copies"],
)
def test_fingerprint_equality_matches_paragraph_multiset_equality(
    spark, one, other, equal
):
    assert (
        evaluate(
            spark,
            one,
            other,
            lambda left, right: fingerprint(left) == fingerprint(right),
        )
        is equal
    )


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    original = "\n".join(LINES[:30])
    delta = "\n".join(LINES[20:30])
    after_insert = evaluate(
        spark,
        original,
        delta,
        lambda text, added: fingerprints.insert(fingerprint(text), added),
    )
    after_delete = evaluate(
        spark,
        original,
        delta,
        lambda text, removed: fingerprints.delete(fingerprint(text), removed),
    )
    assert after_insert == reference_fingerprint(
        f"{delta}\n{original}"
    ) and after_delete == reference_fingerprint("\n".join(LINES[:20]))


@pytest.mark.parametrize("shared", [0, 50, 80, 100])
def test_similarity_estimates_paragraph_overlap(spark, shared):
    left_text = "\n".join(LINES[:100])
    right_text = "\n".join(LINES[100 - shared : 200 - shared])
    estimate = evaluate(
        spark,
        left_text,
        right_text,
        lambda left, right: fingerprint_similarity(
            fingerprint(left), fingerprint(right)
        ),
    )
    assert estimate == pytest.approx(shared / 100, abs=0.2 if shared < 100 else 0)


def test_empty_text_is_similar_only_to_empty_text(spark):
    similarities = [
        evaluate(
            spark,
            "",
            other,
            lambda a, b: fingerprint_similarity(fingerprint(a), fingerprint(b)),
        )
        for other in (None, "x")
    ]
    assert similarities == [1.0, 0.0]


def test_similarity_to_edited_and_next_documents_approximates_exact_cosine(spark):
    def make_text(start: int, count: int) -> str:
        return "\n".join(f"paragraph {i}" for i in range(start, start + count))

    def cosine_similarity(left: str, right: str) -> float:
        left_paragraphs = set(left.split("\n"))
        right_paragraphs = set(right.split("\n"))
        return (
            len(left_paragraphs & right_paragraphs)
            / (len(left_paragraphs) * len(right_paragraphs)) ** 0.5
        )

    rows = [
        (n, (n + 1) % 12, make_text(n * n, 20), make_text(n * n + 2 * n, 20))
        for n in range(12)
    ]
    docs = frame(
        spark, rows, "doc_id bigint, next_id bigint, text string, edited string"
    )
    comparison_df = queries.compare_with_edits(docs)
    errors = []
    for result, (_, next_id, text, edited) in zip(
        sorted(comparison_df.collect()), rows, strict=True
    ):
        errors += [
            abs(result.near_edited - cosine_similarity(text, edited)),
            abs(result.near_next - cosine_similarity(text, rows[next_id][2])),
        ]
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.08
