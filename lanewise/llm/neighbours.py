"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Vectors are clustered into lists of about equal size, and boundary vectors are replicated to several lists. A query
traverses an in-memory centroid graph and probes only the lists within a *ratio* of its distance to the nearest
centroid. That ratio is calibrated as the smallest that reaches a target recall against brute force. Lists are probed
in rounds, nearest first, and later rounds emit only candidates that can improve the query's current top k. This keeps
the shuffle small regardless of how many lists a query probes.

An extra coordinate gives all vectors the same norm, so that maximizing the inner product is equivalent to minimizing
the distance (Bachrach et al., 2014). It is used only to select lists; scores come from the original vectors.

An index can be updated incrementally: new vectors are assigned to existing lists, and oversized lists are split,
which reassigns only their own vectors (Xu et al., 2023).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    hypot,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from lanewise.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalize
from lanewise.llm.corpus import positions_in_runs
from lanewise.llm.top_scores import TopKAccumulator
from lanewise.llm.vectors import as_matrix, split_batches, is_finite, most_common_length
from lanewise.operators.ranking import top_per_group
from lanewise.plans.parallel import task_count
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import create_empty_df

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
TARGET_RECALL, TRIAL_QUERIES = 0.96, 256
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_WALKERS, _SCANNED = 256, 4096
_FIRST_WAVE, _WAVE_GROWTH = 4, 16
# A list may be larger or smaller than its target size by this factor before it is refitted.
_SLACK = 2
# Candidate ratios for calibration. The last one probes every list.
_PROBE_RATIOS = (*(1 + 0.002 * 1.05**step for step in range(200)), 1e17)


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings.

    Centroids are fitted on a sample of at most ``sample_values`` components, with one centroid per ``list_size`` rows
    of the full table, up to ``max_lists``. A vector is assigned to at most ``replicas`` lists within ``boundary`` times
    its distance to the nearest centroid. A task scores a ``page`` of one list against a ``block`` of queries; larger
    lists and query sets are split, never truncated.
    """

    list_size: int = 256
    max_lists: int = 8192
    sample_values: int = 1 << 22
    replicas: int = 4
    boundary: float = 1.2
    degree: int = 16
    beam: int = 8
    page: int = 4096
    block: int = 1024


@dataclass(frozen=True)
class _Router:
    """Broadcast state for routing vectors to posting lists. ``longest`` is the maximum vector norm at build time."""

    graph: CentroidGraph
    longest: float
    layout: IndexConfig

    @property
    def length(self) -> int:
        return self.graph.centroids.shape[1] - 1

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layout = self.layout
        return self.graph.homes(
            _project_to_unit_sphere(vectors, self.longest),
            layout.boundary,
            layout.beam,
            layout.replicas,
        )

    def probes(
        self, queries: np.ndarray, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.graph.within(
            np.pad(l2_normalize(queries), ((0, 0), (0, 1))), ratio, self.layout.beam
        )[:2]


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Project vectors onto the unit sphere. Later additions that exceed ``max_norm`` keep only their direction."""
    with np.errstate(over="ignore"):
        scaled = vectors / max_norm
        residual = 1 - np.einsum("ij,ij->i", scaled, scaled)
    scaled[residual < 0] = l2_normalize(vectors[residual < 0])
    return np.column_stack([scaled, np.sqrt(np.maximum(residual, 0))])


def _norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, component: hypot(acc, component))


def _filter_valid_vectors(df: DataFrame, length: int | None = None) -> DataFrame:
    vector = col("embedding")
    valid_df = df.select(col("vec_id").cast("long"), vector).where(
        isnotnull("vec_id")
        & is_finite(vector)
        & exists(vector, lambda component: component != 0)
    )
    return valid_df if length is None else valid_df.where(size(vector) == length)


def _deduplicate_vectors(df: DataFrame, length: int, k: int) -> DataFrame:
    """Return distinct valid rows, keeping the ``k + 1`` smallest ids per vector, as a search can return no others."""
    keyed_df = (
        _filter_valid_vectors(df, length)
        .distinct()
        .withColumn("key", xxhash64("embedding"))
    )
    return top_per_group(
        keyed_df, ["key", "embedding"], ["vec_id"], k + 1, "copy"
    ).select("vec_id", "embedding")


def _lists_to_refit(
    sizes: np.ndarray, list_size: int, most_lists: int
) -> tuple[list[int], int]:
    """Return the ids of the lists to recluster and the new cluster count, which is at least the number of ids.

    Selects the oversized lists and, if ``most_lists`` leaves no room to split them, the smallest ones to free up slots.
    """
    target_size = max(list_size, sizes.sum() / most_lists)
    free_slots = most_lists - len(sizes)
    oversized = np.flatnonzero(sizes > _SLACK * target_size)
    by_size = np.argsort(sizes, kind="stable")
    shortfall = max(
        0, round(sizes[oversized].sum() / target_size) - len(oversized) - free_slots
    )
    list_ids = [
        *oversized.tolist(),
        *by_size[sizes[by_size] < target_size / _SLACK][:shortfall].tolist(),
    ]
    return list_ids, int(
        np.clip(
            round(sizes[list_ids].sum() / target_size),
            len(list_ids),
            len(list_ids) + free_slots,
        )
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the rows with the smallest hashes, so that the sample is independent of partitioning."""
    fraction = min(1.0, (1.2 * sample_size + 100) / max(df.count(), 1))
    row_hash = pmod(xxhash64("vec_id", "embedding"), lit(1 << 53))
    return (
        df.where(row_hash <= fraction * (1 << 53))
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )


def _route_batches(
    batches: Iterator[pa.RecordBatch], router: Broadcast, ratio: float | None
) -> Iterator[pa.RecordBatch]:
    """Add a ``lists`` column of each vector's assigned lists or, given a ratio, its lists to probe, nearest first."""
    for batch in split_batches(batches, _WALKERS):
        vectors = as_matrix(batch["embedding"], router.value.length)
        row_idx, list_ids = (
            router.value.homes(vectors)
            if ratio is None
            else router.value.probes(vectors, ratio)
        )
        offsets = np.append(
            0, np.bincount(row_idx, minlength=len(batch)).cumsum()
        ).astype(np.int32)
        lists = pa.ListArray.from_arrays(
            offsets, list_ids[row_idx.argsort(kind="stable")].astype(np.int32)
        )
        yield batch.append_column("lists", lists)


def _assign_posting_lists(
    df: DataFrame, router: Broadcast, ratio: float | None = None
) -> MaterializedResult:
    schema = df.withColumn("lists", lit(None).cast("array<int>")).schema
    routed_df = df.mapInArrow(
        partial(_route_batches, router=router, ratio=ratio), schema
    )
    return materialize(routed_df, most_lists=F.max(size("lists")))


def _prefilter_candidates(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may meet the query's threshold and rank in its top ``k``.

    The matrix product uses single precision on components scaled to at most one, with a margin for rounding error.
    Only queries that still have more than ``k`` candidates above their threshold are ranked.
    """
    query_scale = np.abs(queries).max(axis=1)
    candidate_scale = np.abs(candidates).max(initial=np.finfo(float).tiny)
    left = (queries / query_scale[:, None]).astype(np.float32)
    right = (candidates / candidate_scale).astype(np.float32)
    margin = (
        4
        * (queries.shape[1] + 2)
        * np.finfo(np.float32).eps
        * np.abs(left).sum(axis=1, keepdims=True)
    )
    approx_scores = left @ right.T
    with np.errstate(over="ignore"):
        mask = (
            approx_scores
            >= (thresholds / query_scale / candidate_scale).astype(np.float32)[:, None]
            - margin
        )
    if len(over_limit := np.flatnonzero(mask.sum(axis=1, dtype=np.int32) > k)):
        approx_scores = approx_scores[over_limit]
        mask[over_limit] &= (
            approx_scores
            >= np.partition(approx_scores, -k, axis=1)[:, [-k]] - margin[over_limit]
        )
    return np.divmod(np.flatnonzero(mask), max(len(candidates), 1))


def _top_k_pairs(
    queries: pa.Table, candidates: pa.Table, length: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, excluding its own id and scores clearly below its optional ``floor``.

    Prefiltered pairs are rescored component by component in double precision, so that a pair gets the same score in
    every list and identical vectors tie exactly.
    """
    query_matrix, candidate_matrix = (
        as_matrix(table["embedding"], length) for table in (queries, candidates)
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    thresholds = (
        queries["floor"].fill_null(-np.inf).to_numpy()
        if "floor" in queries.column_names
        else -np.inf
    )
    max_self_matches = np.unique(vec_ids, return_counts=True)[1].max(initial=0)
    query_idx, vec_idx = _prefilter_candidates(
        query_matrix, candidate_matrix, thresholds, k + max_self_matches
    )
    ids_differ = query_ids[query_idx] != vec_ids[vec_idx]
    query_idx = query_idx[ids_differ]
    vec_idx = vec_idx[ids_differ]
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(
        query_matrix.T.copy(), candidate_matrix.T.copy()
    ):
        scores += query_values[query_idx] * candidate_values[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[positions_in_runs(query_idx[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_neighbours(scores: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs across lists and rank them. Each task emits only a query's top ``k`` distinct pairs."""
    dense_rank = expr(
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    top_k_df = scores.withColumn("place", dense_rank).where(col("place") <= k)
    pairs_df = top_k_df.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked_df = top_per_group(
        pairs_df, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class PostingIndex:
    """An index for top-``k`` search, holding the materialized ``vectors`` and the ``lists`` each is assigned to."""

    vectors: DataFrame
    router: Broadcast | None
    k: int

    def search(self, queries: DataFrame, ratio: float | None = None) -> DataFrame:
        """Find up to ``k`` neighbours for each ``vec_id`` and ``embedding``, excluding the query's own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and the inner product as ``score``; ties go to the smaller id.
        Queries that :func:`build_index` would filter out return no rows, and queries with the same id share a ranking.
        If ``ratio`` is omitted, :meth:`calibrate` chooses it.
        """
        empty_df = create_empty_df(queries.sparkSession, NEIGHBOURS_SCHEMA)
        if self.router is None:
            return empty_df
        valid_queries = materialize(
            _filter_valid_vectors(queries, self.router.value.length).distinct()
        ).frame
        results = self._probe(
            valid_queries,
            self.calibrate(valid_queries) if ratio is None else ratio,
            empty_df,
        )
        # Queries with fewer than k results fall back to probing every list.
        incomplete = materialize(
            valid_queries.join(self._floors(results), "vec_id", "left_anti")
        )
        return (
            self._probe(incomplete.frame, _PROBE_RATIOS[-1], results)
            if incomplete.rows
            else results
        )

    def calibrate(
        self,
        queries: DataFrame,
        recall: float = TARGET_RECALL,
        sample_size: int = TRIAL_QUERIES,
    ) -> float:
        """Return the smallest probe ratio that reaches the target ``recall`` on ``sample_size`` sampled queries."""
        router = self.router.value
        sample = _sample_by_hash(
            _filter_valid_vectors(queries, router.length), sample_size
        )
        neighbours = broadcast(self._brute_force(sample)).join(self.vectors, "vec_id")
        ground_truth = neighbours.select("query_id", "lists").collect()
        query_ids = sample["vec_id"].to_numpy()
        query_matrix = as_matrix(sample["embedding"], router.length)
        low, high = 0, len(_PROBE_RATIOS) - 1
        while ground_truth and low < high:
            middle = (low + high) // 2
            row_idx, list_ids = router.probes(query_matrix, _PROBE_RATIOS[middle])
            probed = set(zip(query_ids[row_idx].tolist(), list_ids.tolist()))
            hits = sum(
                any((query_id, list_id) in probed for list_id in lists)
                for query_id, lists in ground_truth
            )
            low, high = (
                (low, middle)
                if hits >= recall * len(ground_truth)
                else (middle + 1, high)
            )
        return _PROBE_RATIOS[high]

    def measure_recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        sample_size: int = 4 * TRIAL_QUERIES,
    ) -> float:
        """Return the recall of search ``results`` against brute force on ``sample_size`` sampled queries."""
        if self.router is None:
            return 1.0
        ground_truth = materialize(
            self._brute_force(
                _sample_by_hash(
                    _filter_valid_vectors(queries, self.router.value.length),
                    sample_size,
                )
            )
        )
        hits = results.join(
            broadcast(ground_truth.frame), ["query_id", "vec_id"], "left_semi"
        ).count()
        return hits / ground_truth.rows if ground_truth.rows else 1.0

    def extended(self, embeddings: DataFrame) -> PostingIndex:
        """Return the index with ``embeddings`` added, filtered as in :func:`build_index`. Only new rows are routed.

        Vectors must match the index's dimension. An empty index is rebuilt with the default config. Call
        :meth:`rebalanced` after many additions, or after adding vectors from a different distribution.
        """
        if self.router is None:
            return build_index(embeddings, self.k)
        incoming_df = _deduplicate_vectors(embeddings, self.router.value.length, self.k)
        added = _assign_posting_lists(
            incoming_df.join(self.vectors, ["vec_id", "embedding"], "left_anti"),
            self.router,
        )
        return (
            replace(self, vectors=self.vectors.unionByName(added.frame))
            if added.rows
            else self
        )

    def list_sizes(self) -> np.ndarray:
        """Return the vector count of each list, excluding replicas. The result has at most ``max_lists`` entries."""
        if self.router is None:
            return np.zeros(0, np.int64)
        primary_counts = (
            self.vectors.groupBy(col("lists")[0].alias("list")).count().toArrow()
        )
        sizes = np.zeros(len(self.router.value.graph.links), np.int64)
        sizes[primary_counts["list"].to_numpy()] = primary_counts["count"].to_numpy()
        return sizes

    def rebalanced(self) -> PostingIndex:
        """Return the index with lists over twice the target size split, or the same index if there are none.

        Their centroids are refitted on a sample bounded by ``sample_values``, and only the vectors assigned to them
        are rerouted. Lists that are not refitted keep their id, centroid and vectors.
        """
        if self.router is None:
            return self
        router = self.router.value
        sizes = self.list_sizes()
        layout = router.layout
        sample_size = max(1, router.layout.sample_values // router.length)
        max_lists = max(len(sizes), min(layout.max_lists, sample_size // 2))
        refit_ids, n_clusters = _lists_to_refit(sizes, layout.list_size, max_lists)
        if not refit_ids:
            return self
        sample = _sample_by_hash(
            self.vectors.where(col("lists")[0].isin(refit_ids)), sample_size
        )["embedding"]
        fitted = fit_balanced_centroids(
            _project_to_unit_sphere(as_matrix(sample, router.length), router.longest),
            n_clusters,
        )
        centroids = np.vstack([router.graph.centroids, fitted[len(refit_ids) :]])
        centroids[refit_ids] = fitted[: len(refit_ids)]
        graph = CentroidGraph.over(centroids, layout.degree)
        new_router = self.vectors.sparkSession.sparkContext.broadcast(
            replace(router, graph=graph)
        )
        needs_rerouting = exists("lists", lambda list_id: list_id.isin(refit_ids))
        rerouted = _assign_posting_lists(
            self.vectors.where(needs_rerouting).drop("lists"), new_router
        )
        return PostingIndex(
            self.vectors.where(~needs_rerouting).unionByName(rerouted.frame),
            new_router,
            self.k,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Metadata is written last, so a partial write cannot be loaded."""
        spark = self.vectors.sparkSession
        metadata = {"k": self.k}
        self.vectors.write.parquet(f"{path}/vectors")
        if self.router is not None:
            router = self.router.value
            graph = self.router.value.graph
            lists = {
                "list": range(len(graph.links)),
                "centroid": list(graph.centroids),
                "links": list(graph.links),
            }
            spark.createDataFrame(pa.table(lists)).write.parquet(f"{path}/lists")
            metadata |= {"longest": router.longest, "layout": asdict(router.layout)}
        HadoopPath(spark, f"{path}/index.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostingIndex:
        """Load an index written by :meth:`save`. Only the graph of up to ``max_lists`` centroids is held in memory."""
        metadata = json.loads(HadoopPath(spark, f"{path}/index.json").read_text())
        router = None
        if "layout" in metadata:
            lists = spark.read.parquet(f"{path}/lists").toArrow().sort_by("list")
            graph = CentroidGraph(
                *(np.stack(lists[name].to_numpy()) for name in ("centroid", "links"))
            )
            layout = IndexConfig(**metadata["layout"])
            router = spark.sparkContext.broadcast(
                _Router(graph, metadata["longest"], layout)
            )
        return cls(spark.read.parquet(f"{path}/vectors"), router, metadata["k"])

    def _brute_force(self, sample: pa.Table) -> DataFrame:
        length, k = self.router.value.length, self.k

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKAccumulator(k)
            for batch in split_batches(batches, _SCANNED):
                top_k.add(_top_k_pairs(sample, pa.table(batch), length, k))
            yield from top_k.batches()

        return _rank_neighbours(
            self.vectors.drop("lists").mapInArrow(scan_partition, _SCORES_SCHEMA), k
        )

    def _floors(self, results: DataFrame) -> DataFrame:
        """Return the score threshold for new candidates, for each query that already has ``k`` results."""
        return results.where(col("rank") == self.k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )

    def _probe(self, queries: DataFrame, ratio: float, results: DataFrame) -> DataFrame:
        """Refine ``results`` by probing each query's lists in rounds of increasing size."""
        probes = _assign_posting_lists(queries, self.router, ratio)
        start = 0
        stop = _FIRST_WAVE
        while start < (probes.metrics["most_lists"] or 0):
            round_df = probes.frame.withColumn(
                "lists", F.slice("lists", start + 1, stop - start)
            ).where("size(lists) > 0")
            scores = self._scan(round_df.join(self._floors(results), "vec_id", "left"))
            results = materialize(
                _rank_neighbours(results.drop("rank").union(scores), self.k)
            ).frame
            start, stop = stop, stop * _WAVE_GROWTH
        probes.discard()
        return results

    def _scan(self, probes: DataFrame) -> DataFrame:
        """Score every page of a list against every block of the queries that probe it."""
        layout = self.router.value.layout
        length = self.router.value.length
        postings, queries = (
            df.withColumn("list", explode("lists")).drop("lists")
            for df in (self.vectors, probes)
        )
        pages = postings.groupBy("list").agg(
            ceil(count("*") / layout.page).alias("pages")
        )
        blocks = queries.groupBy("list").agg(
            ceil(count("*") / layout.block).alias("blocks")
        )
        tile_counts = materialize(pages.join(blocks, "list")).frame
        tile_keys = ("list", "page", "block")
        k = self.k

        def partition_by_tile(
            df: DataFrame, hash_col: str, explode_col: str
        ) -> DataFrame:
            """Assign rows to tiles, broadcasting the tile counts, which have only one row per list.

            The partition count is fixed because scoring costs far more than the data size suggests.
            """
            return (
                df.join(broadcast(tile_counts), "list")
                .withColumn(
                    hash_col, pmod(xxhash64("vec_id", "embedding"), f"{hash_col}s")
                )
                .withColumn(
                    explode_col, explode(expr(f"sequence(0L, {explode_col}s - 1)"))
                )
                .drop("pages", "blocks")
                .repartition(task_count(df.sparkSession), *tile_keys)
            )

        def score_tile(block: pa.Table, page: pa.Table) -> pa.Table:
            return _top_k_pairs(block, page, length, k)

        cogrouped = (
            partition_by_tile(queries, "block", "page")
            .groupBy(*tile_keys)
            .cogroup(partition_by_tile(postings, "page", "block").groupBy(*tile_keys))
        )
        return cogrouped.applyInArrow(score_tile, _SCORES_SCHEMA)


def build_index(
    embeddings: DataFrame, k: int = 20, layout: IndexConfig = IndexConfig()
) -> PostingIndex:
    """Build an index over ``vec_id`` and ``embedding`` for top-``k`` search.

    Rows are skipped if their id is null, or their vector is null, empty or zero, has a null or non-finite
    component, or differs from the most common dimension. Duplicate rows are removed. Identical vectors tie in every
    search, so only their ``k + 1`` smallest ids are kept, which does not affect results. Other columns are ignored,
    and an index built from an empty table returns no results.
    """
    spark = embeddings.sparkSession
    length = most_common_length(_filter_valid_vectors(embeddings), col("embedding"))
    if length is None:
        return PostingIndex(_filter_valid_vectors(embeddings), None, k)
    deduplicated = materialize(
        _deduplicate_vectors(embeddings, length, k),
        longest=F.max(_norm(col("embedding"))),
    )
    max_norm = min(deduplicated.metrics["longest"], np.finfo(float).max)
    sample = _sample_by_hash(
        deduplicated.frame, max(1, layout.sample_values // length)
    )["embedding"]
    n_lists = max(
        1,
        min(
            round(deduplicated.rows / layout.list_size),
            layout.max_lists,
            len(sample) // 2,
        ),
    )
    graph = CentroidGraph.over(
        fit_balanced_centroids(
            _project_to_unit_sphere(as_matrix(sample, length), max_norm), n_lists
        ),
        layout.degree,
    )
    router = spark.sparkContext.broadcast(_Router(graph, max_norm, layout))
    vectors = _assign_posting_lists(deduplicated.frame, router).frame
    deduplicated.discard()
    return PostingIndex(vectors, router, k)
