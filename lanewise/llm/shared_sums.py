"""Common subexpression elimination for sums over overlapping term sets: shared partial sums are computed once.

Implements the per-block and per-chunk steps of :mod:`lanewise.llm.lexical_search`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from lanewise.llm.corpus import positions_in_runs

# Pair each operand with only this many of its item's next most frequent operands, to keep each pass linear.
_PARTNERS = 6


@dataclass(frozen=True)
class SharingDag:
    """A DAG in which each node sums terms and earlier nodes. The last ``items`` nodes hold the item scores.

    Term ``t`` is an input to ``consumers[starts[t]:starts[t + 1]]``, weighted by the matching entries in ``repeats``.
    ``edges`` lists (node, child) pairs in topological order, children first.
    """

    nodes: int
    items: int
    starts: np.ndarray
    consumers: np.ndarray
    repeats: np.ndarray
    edges: list[tuple[int, int]]

    def evaluate(
        self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Compute the item-by-document score matrix from the postings of ``n_docs`` documents."""
        posting_idx = np.repeat(
            np.arange(len(terms)), self.starts[terms + 1] - self.starts[terms]
        )
        consumer_idx = self.starts[terms[posting_idx]] + positions_in_runs(posting_idx)
        flat = np.zeros(self.nodes * n_docs, np.int64)
        np.add.at(
            flat,
            self.consumers[consumer_idx] * n_docs + documents[posting_idx],
            impacts[posting_idx] * self.repeats[consumer_idx],
        )
        accumulators = flat.reshape(self.nodes, n_docs)
        for node, child in self.edges:
            accumulators[node] += accumulators[child]
        return accumulators[self.nodes - self.items :]


def _operands_by_item(
    items_by_operand: Sequence[set[int]], n_items: int
) -> list[list[int]]:
    """Return each item's operands, sorted by the number of items that contain them, descending."""
    operands = [[] for _ in range(n_items)]
    for operand in sorted(
        range(len(items_by_operand)),
        key=lambda operand: -len(items_by_operand[operand]),
    ):
        for item in items_by_operand[operand]:
            operands[item].append(operand)
    return operands


def _shared_pairs(
    items_by_operand: Sequence[set[int]], n_items: int
) -> list[tuple[int, int]]:
    counts = Counter()
    for operands in _operands_by_item(items_by_operand, n_items):
        shared = [operand for operand in operands if len(items_by_operand[operand]) > 1]
        for step in range(1, _PARTNERS + 1):
            counts.update(zip(shared, shared[step:]))
    return [pair for pair, count in counts.most_common() if count > 1]


def mine(items: Sequence[Mapping[int, int]], vocabulary: int) -> SharingDag:
    """Build a DAG of the term sets shared between items, given each item's term frequencies.

    Terms that occur in exactly the same items are first merged into one node, which handles shared passages. The
    most frequent operand pairs are then iteratively replaced by new nodes until no pair is shared.
    """
    items_by_leaf = defaultdict(set)
    for item, terms in enumerate(items):
        for leaf in terms.items():
            items_by_leaf[leaf].add(item)
    leaves = sorted(items_by_leaf)
    items_by_operand, sums = [items_by_leaf[leaf] for leaf in leaves], []

    def merge_operands(operands: Sequence[int]) -> None:
        common_items = set.intersection(
            *(items_by_operand[operand] for operand in operands)
        )
        if len(operands) > 1 and len(common_items) > 1:
            for operand in operands:
                items_by_operand[operand] -= common_items
            items_by_operand.append(common_items)
            sums.append(operands)

    leaves_by_item_set = defaultdict(list)
    for leaf, leaf_items in enumerate(items_by_operand):
        leaves_by_item_set[frozenset(leaf_items)].append(leaf)
    candidates = list(leaves_by_item_set.values())
    while candidates:
        for operands in candidates:
            merge_operands(operands)
        candidates = _shared_pairs(items_by_operand, len(items))

    sums += _operands_by_item(items_by_operand, len(items))
    inputs = [
        (node, operand) for node, operands in enumerate(sums) for operand in operands
    ]
    term_inputs = sorted(
        (*leaves[operand], node) for node, operand in inputs if operand < len(leaves)
    )
    terms, frequencies, consumers = (
        np.array(term_inputs, np.int64).reshape(-1, 3).T.copy()
    )
    edges = [
        (node, operand - len(leaves))
        for node, operand in inputs
        if operand >= len(leaves)
    ]
    return SharingDag(
        len(sums),
        len(items),
        terms.searchsorted(np.arange(vocabulary + 1)),
        consumers,
        frequencies,
        edges,
    )
