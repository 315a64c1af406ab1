"""Test the shared-sum search against brute-force scoring of every item-document pair, using synthetic texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from lanewise.llm import lexical_search, queries, shared_sums, sql
from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tests.support import assert_rows, data_folder, frame

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def one_by_one(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(c.total() for _, c in doc_term_counts)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in doc_term_counts:
            length_norm = 25 + 75 * counts.total() * len(doc_term_counts) // total_terms
            score = sum(
                math.floor(
                    1000
                    * math.log(
                        (2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1)
                    )
                )
                * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
                for term in terms(text)
            )
            scores += [(-score, doc_id is None, doc_id)] if score else []
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1)
        ]
    return rows


@pytest.mark.parametrize("block_terms", [400, lexical_search.BLOCK_TERMS])
def test_scores_match_brute_force(spark, block_terms):
    docs = [
        *((n, make_random_text(n, 30 + n)) for n in range(60)),
        *((100 + n, make_random_text(3, 33)) for n in range(25)),
        *make_edge_case_rows(),
    ]
    docs += [(200, "État état ETAT a_b A1 b"), (201, "?! --")]
    items = [
        (n, f"{make_random_text(n % 5, 20)} {make_random_text(n, 12)}")
        for n in range(24)
    ]
    items += [
        items[0],
        (30, None),
        (31, ""),
        (32, "unheard"),
        (None, "ÉTAT État etat etat B a1 B 😀"),
    ]
    ranked_df = lexical_search.rank_documents(
        documents(spark, docs, "score", "rank", "terms"),
        frame(spark, items, ITEMS_SCHEMA),
        block_terms=block_terms,
    )
    assert_rows(ranked_df, one_by_one(docs, items))


def test_blocks_share_scans_and_ties_break_by_doc_id_across_batches(spark, monkeypatch):
    scans = []
    original_rank_blocks = lexical_search._rank_blocks
    monkeypatch.setattr(lexical_search, "BLOCKS_PER_SCAN", 2)
    monkeypatch.setattr(
        lexical_search,
        "_rank_blocks",
        lambda *args: scans.append(args) or original_rank_blocks(*args),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = [(400 - n, make_random_text(n % 9, 40)) for n in range(400)]
    items = [(n, make_random_text(n, 15)) for n in range(20)]
    block_terms = math.ceil(sum(len(set(terms(text))) for _, text in items) / 4)
    ranked_df = lexical_search.rank_documents(
        documents(session, docs),
        frame(session, items, ITEMS_SCHEMA),
        block_terms=block_terms,
    )
    assert_rows(ranked_df, one_by_one(docs, items))
    assert len(scans) == 2


def test_benchmark_ranking_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_rows(
            queries.benchmark_matches(spark, data_dir),
            connection.sql(sql.BENCHMARK_MATCHES).fetchall(),
        )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_rows(spark, docs, items):
    assert (
        lexical_search.rank_documents(
            documents(spark, docs), frame(spark, items, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_shared_term_sets_are_summed_once():
    rng = random.Random(0)
    passages = [range(40 * n, 40 * n + 40) for n in range(5)]
    common_terms = range(200, 212)
    items = [
        Counter(
            [*rng.choice(passages), *rng.choice(passages), *rng.sample(common_terms, 6)]
        )
        for _ in range(80)
    ]
    dag = shared_sums.mine(items, 212)
    assert len(dag.consumers) + len(dag.edges) < sum(map(len, items)) / 5
    assert any(node < dag.nodes - dag.items for node, _ in dag.edges)
    term_ids = np.arange(212)
    term_counts = dag.evaluate(term_ids, term_ids, np.ones(212, np.int64), 212)
    assert term_counts.tolist() == [
        [item[term] for term in range(212)] for item in items
    ]


def test_relative_length_does_not_overflow_with_billions_of_documents():
    bm25, num_docs = lexical_search.Bm25(), 50 * 10**9
    lengths = bm25.relative_lengths(
        np.array([300, 3_000_000]), num_docs, terms=300 * num_docs
    )
    assert lengths.tolist() == [100, 750_025]
    assert bm25.saturated(np.array([1, 1]), lengths).tolist() == [555_555, 166]
