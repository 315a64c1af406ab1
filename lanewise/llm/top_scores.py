"""Track the running top-k rows per query within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lanewise.llm.corpus import positions_in_runs


class TopKAccumulator:
    """Keep the top ``k`` rows per query from (query, id, score) tables. Ties sort by ascending id, nulls last."""

    def __init__(self, k: int):
        self._k, self._best = k, None

    def add(self, candidates: pa.Table) -> None:
        query_col, id_col, score_col = candidates.column_names
        rows = (
            candidates
            if self._best is None
            else pa.concat_tables([self._best, candidates])
        )
        rows = rows.sort_by(
            [(query_col, "ascending"), (score_col, "descending"), (id_col, "ascending")]
        )
        self._best = rows.filter(
            positions_in_runs(rows[query_col].to_numpy()) < self._k
        )

    def floors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries that already have ``k`` rows, and each one's score threshold for entering the top k."""
        queries, scores = (self._best.column(index).to_numpy() for index in (0, 2))
        is_kth = positions_in_runs(queries) == self._k - 1
        return queries[is_kth], scores[is_kth]

    def batches(self) -> list[pa.RecordBatch]:
        return [] if self._best is None else self._best.to_batches()
