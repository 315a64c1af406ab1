"""Rank a corpus against a batch of queries (items) with BM25, computing shared partial sums only once.

Term sets shared between items are mined into a DAG (:mod:`lanewise.llm.shared_sums`). Each task fills one
accumulator per node for a chunk of its documents, and combines them along the DAG into the items' scores. Work is
partitioned by document rather than by term, so frequent terms do not become hot keys: only each task's document
frequencies and top-k documents per item are shuffled.

Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from lanewise.llm.corpus import run_start_mask, sanitize_text
from lanewise.llm.shared_sums import SharingDag, mine
from lanewise.llm.top_scores import TopKAccumulator
from lanewise.llm.vectors import split_batches
from lanewise.operators.ranking import top_per_group
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.sources.tables import create_empty_df

RANKING = "item_id long, rank int, doc_id long, score long"
BLOCK_TERMS, BLOCKS_PER_SCAN = 1 << 18, 8
# Translation table: lowercase ASCII letters, preserve digits and non-ASCII bytes, and map the rest to spaces.
_FOLDED = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_TEXT_BYTES, _ACCUMULATOR_CELLS = 4 << 20, 1 << 22
_POSTINGS = "doc_id long, length long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with term frequency saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    @staticmethod
    def weight(documents: int, doc_freq: int) -> int:
        """Return the inverse document frequency (IDF), scaled by 1000."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def relative_lengths(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length as a percentage of the mean, damped by ``b``.

        Uses Python integers because the product can overflow 64 bits for a long document in a corpus of billions.
        """
        return (
            100
            - self.b_percent
            + self.b_percent * documents * lengths.astype(object) // terms
        ).astype(np.int64)

    def saturated(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated, length-normalised term frequency, scaled by one million."""
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * relative_lengths)
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
    """Tokenize (id, text) rows in chunks of a few MB, yielding the ids, each term's row index, and the terms."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)
        bounds = [
            *run_start_mask(sizes.cumsum() // _TEXT_BYTES).nonzero()[0],
            len(batch),
        ]
        for start, stop in zip(bounds, bounds[1:]):
            ids, texts = batch[start:stop].columns
            normalized = pa.array(
                [text.translate(_FOLDED) for text in texts.to_pylist()],
                pa.large_binary(),
            )
            tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
            is_term = pc.not_equal(tokens.flatten(), "")
            yield ids, pc.list_parent_indices(tokens).filter(
                is_term
            ).to_numpy(), tokens.flatten().filter(is_term)


def _explode_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, rows, terms in _tokenize_batches(batches):
        yield pa.record_batch(
            {"item_id": ids.take(rows), "term": terms.cast(pa.string())}
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count and in-vocabulary term frequencies, skipping documents with no tokens."""
    for ids, rows, terms in _tokenize_batches(batches):
        term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
        pairs, counts = np.unique(
            (rows * len(vocabulary.value) + term_ids)[term_ids >= 0], return_counts=True
        )
        posting_rows, posting_terms = np.divmod(pairs, len(vocabulary.value))
        offsets = posting_rows.searchsorted(np.arange(len(ids) + 1)).astype(np.int32)
        list_cols = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (posting_terms, counts)
        ]
        lengths = np.bincount(rows, minlength=len(ids))
        yield pa.record_batch(
            [ids, lengths, *list_cols], ["doc_id", "length", "terms", "counts"]
        ).filter(lengths > 0)


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer for one block of items, using corpus-wide statistics."""

    item_ids: pa.Array
    dag: SharingDag
    weights: np.ndarray
    documents: int
    terms: int
    formula: Bm25

    def scores(self, postings: pa.RecordBatch) -> np.ndarray:
        terms, counts = (
            postings[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        rows = np.repeat(
            np.arange(len(postings)), pc.list_value_length(postings["terms"]).to_numpy()
        )
        lengths = self.formula.relative_lengths(
            postings["length"].to_numpy(), self.documents, self.terms
        )
        saturated_tf = self.formula.saturated(counts, lengths[rows])
        return self.dag.evaluate(
            terms, rows, self.weights[terms] * saturated_tf, len(postings)
        )


def _top_k_documents(
    batches: Iterator[pa.RecordBatch], scorer: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    top_k = TopKAccumulator(k)
    thresholds = np.ones(scorer.value.dag.items, np.int64)
    for chunk in split_batches(
        batches, max(1, _ACCUMULATOR_CELLS // scorer.value.dag.nodes)
    ):
        scores = scorer.value.scores(chunk)
        if len(
            items_to_prune := np.flatnonzero(
                (scores >= thresholds[:, None]).sum(axis=1) > k
            )
        ):
            thresholds[items_to_prune] = np.partition(
                scores[items_to_prune], -k, axis=1
            )[:, -k]
        item, row = (scores >= thresholds[:, None]).nonzero()
        if len(item):
            top_k.add(
                pa.table(
                    {
                        "item": item,
                        "doc_id": chunk["doc_id"].take(row),
                        "score": scores[item, row],
                    }
                )
            )
            np.put(thresholds, *top_k.floors())
    for batch in top_k.batches():
        yield batch.set_column(0, "item_id", scorer.value.item_ids.take(batch["item"]))


def _rank_block(
    postings: MaterializedResult,
    weights: np.ndarray,
    block: pa.Table,
    k: int,
    formula: Bm25,
) -> DataFrame:
    """Rank the materialized postings for one block of items. The ``place`` column is each term's vocabulary index."""
    item_terms = defaultdict(dict)
    for item_id, term_id, count in zip(
        *(block[name].to_pylist() for name in ("item_id", "place", "count"))
    ):
        item_terms[item_id][term_id] = count
    item_ids = pa.array(item_terms, pa.int64())
    dag = mine(list(item_terms.values()), len(weights))
    scorer = postings.frame.sparkSession.sparkContext.broadcast(
        _Scorer(
            item_ids, dag, weights, postings.rows, postings.metrics["terms"], formula
        )
    )
    scored = postings.frame.mapInArrow(
        partial(_top_k_documents, scorer=scorer, k=k),
        "item_id long, doc_id long, score long",
    )
    ranked = materialize(
        top_per_group(
            scored, ["item_id"], ["score DESC", "doc_id NULLS LAST"], k, "rank"
        )
    )
    scorer.unpersist()
    return ranked.frame


def _rank_blocks(
    texts: DataFrame, terms: pa.Table, k: int, formula: Bm25
) -> list[DataFrame]:
    """Build postings for several blocks in a single corpus scan, and reuse them to rank each ``block``."""
    vocabulary = pc.unique(terms["term"])
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        vocabulary.cast(pa.large_string())
    )
    postings = materialize(
        texts.mapInArrow(
            partial(_build_postings, vocabulary=broadcast_vocab), _POSTINGS
        ),
        terms=F.sum("length"),
    )
    broadcast_vocab.unpersist()

    doc_freqs = (
        postings.frame.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(len(vocabulary), np.int64)
    idf[doc_freqs["term"].to_numpy()] = [
        formula.weight(postings.rows, freq) for freq in doc_freqs["count"].to_pylist()
    ]

    indexed = terms.append_column("place", pc.index_in(terms["term"], vocabulary))
    blocks = (
        indexed.filter(pc.equal(indexed["block"], block_id))
        for block_id in pc.unique(indexed["block"])
    )
    rankings = [_rank_block(postings, idf, block, k, formula) for block in blocks]
    postings.discard()
    return rankings


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    formula: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 ``score`` for each item's ``text``, with their ``rank``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Repeated terms in an
    item count each time. The result is exact, and ties are broken by ascending ``doc_id``, nulls last. Items are
    processed in blocks of about ``block_terms`` terms, with ``BLOCKS_PER_SCAN`` blocks per corpus scan; this bounds
    driver and task memory without affecting the result.

    Texts are never truncated. Null or empty texts have no terms: such documents are excluded from corpus statistics,
    and such items produce no rows. ``docs`` is not deduplicated, so a duplicate row can be ranked twice. Distinct
    texts with the same ``item_id``, including null, are merged into one item. Other columns are ignored, and either
    input may be empty.
    """

    def select_texts(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(
            col(id_col).cast("long"), sanitize_text().cast("binary").alias("text")
        )

    terms = (
        select_texts(items, "item_id")
        .distinct()
        .mapInArrow(_explode_item_terms, "item_id long, term string")
    )
    term_counts = materialize(terms.groupBy("item_id", "term").count())
    n_blocks = -(-term_counts.rows // block_terms)
    rankings = []
    bucketed = term_counts.frame.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks))
    )
    for start in range(0, n_blocks, BLOCKS_PER_SCAN):
        if len(
            blocks := bucketed.where(
                col("block").between(start, start + BLOCKS_PER_SCAN - 1)
            ).toArrow()
        ):
            rankings += _rank_blocks(select_texts(docs, "doc_id"), blocks, k, formula)
    term_counts.discard()
    return reduce(
        DataFrame.unionByName, rankings, create_empty_df(docs.sparkSession, RANKING)
    )
