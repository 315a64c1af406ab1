"""Connected components, shortest path costs and PageRank on edge tables.

Shuffling once per hop would take hundreds of shuffles on a road network. Instead, the edges are partitioned
into blocks of bounded size, each task solves its block locally, and Spark exchanges cross-block updates
until convergence. Every iteration is materialized to truncate lineage.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, spark_partition_id

from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

# A block has at most BLOCK_EDGES edges. Blocks can be as small as MIN_BLOCK_EDGES to keep every core busy.
BLOCK_EDGES, MIN_BLOCK_EDGES = 250_000, 1024
# History size for Anderson acceleration in PageRank. The ridge term stabilizes weights for nearly collinear states.
_MIXED_STATES, _RIDGE = 8, 1e-10
_STATE = ("score", "pending")
# An edge with at least this share of its source's outgoing weight is kept within one block if possible.
_STRONG_SHARE = 0.25

# Pickle the block solvers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _node_type(edges: DataFrame) -> str:
    return edges.schema["src"].dataType.simpleString()


def block_count(edges: MaterializedResult, block_edges: int) -> int:
    """Return a block count that bounds block size and uses every core, unless the blocks would be too small."""
    parallelism = edges.frame.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(edges.rows / block_edges),
        min(parallelism, edges.rows // MIN_BLOCK_EDGES),
    )


def _label_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in a block with the root of its local component, the node with the lowest priority."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    priorities = np.concatenate([edges["src_priority"], edges["dst_priority"]])
    nodes = pd.Index(pd.unique(endpoints[np.argsort(priorities, kind="stable")]))
    src = nodes.get_indexer(edges["src"])
    dst = nodes.get_indexer(edges["dst"])
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by an undirected ``src``-``dst`` edge.

    A component is identified by one of its nodes. Each iteration merges every node into its lowest-priority
    root across all blocks. Priorities are hashes, so even a long chain shrinks by a
    constant factor per iteration.
    """
    unique_edges = materialize(
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    num_blocks = block_count(unique_edges, block_edges)
    node_type = _node_type(edges)
    prioritized = unique_edges.frame.selectExpr(
        "*", "xxhash64(src) AS src_priority", "xxhash64(dst) AS dst_priority"
    )
    partitioned = (
        prioritized.repartitionByRange(num_blocks, "src", "dst")
        if num_blocks > 1
        else prioritized.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInPandas(_label_block, f"node {node_type}, root {node_type}")
    ).frame
    if num_blocks == 1:
        return local_roots.withColumnRenamed("root", "component")
    labels = materialize(
        local_roots.groupBy("node").agg(expr("min_by(root, xxhash64(root)) AS label"))
    ).frame
    root_labels = (
        local_roots.join(labels, "node")
        .selectExpr("root AS node", "label AS src")
        .distinct()
    )
    contracted = root_labels.join(labels, "node").selectExpr("src", "label AS dst")
    merged = materialize(
        connected_components(contracted, block_edges).withColumnRenamed("node", "label")
    )
    return join_lookup(labels, merged, ["label"], "left").selectExpr(
        "node", "coalesce(component, label) AS component"
    )


def with_component(
    nodes: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add ``component`` to rows with a unique ``node``. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges, block_edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _relax_block(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one block, starting from the seed nodes' current costs."""
    if seeds.empty:
        return seeds[["node", "cost"]]
    neighbours = defaultdict(list)
    for src, dst, cost in zip(edges["src"], edges["dst"], edges["cost"]):
        neighbours[src].append((dst, cost))
        neighbours[dst].append((src, cost))
    queue = sorted(zip(seeds["cost"], seeds["node"]))
    settled = {}
    while queue:
        path_cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = path_cost
            for neighbour, cost in neighbours[node]:
                if neighbour not in settled:
                    heapq.heappush(queue, (path_cost + cost, neighbour))
    return pd.DataFrame({"node": list(settled), "cost": list(settled.values())})


def shortest_path_costs(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each ``node`` and its minimum ``cost`` from any of the ``sources`` over undirected edges with a ``cost``.

    Unreachable nodes are omitted. Blocks are range-partitioned by node id, so ids that sort by location need the
    fewest iterations. A block is recomputed only when the cost of one of its border nodes decreases.
    """
    input_edges = materialize(edges.select("src", "dst", "cost"))
    partitioned = input_edges.frame.repartitionByRange(
        block_count(input_edges, block_edges), "src", "dst"
    )
    tagged_edges = materialize(
        partitioned.withColumn("block", spark_partition_id())
    ).frame
    node_blocks = tagged_edges.selectExpr(
        "explode(array(src, dst)) AS node", "block"
    ).distinct()
    border_flags = node_blocks.groupBy("node").agg(expr("count(*) > 1 AS is_border"))
    costs = (
        sources.select("node")
        .distinct()
        .selectExpr("node", "0D AS cost", "true AS improved")
    )
    previous = None
    while True:
        seeds = node_blocks.join(costs.where("improved"), "node").select(
            "block", "node", "cost"
        )
        active_edges = tagged_edges.join(
            seeds.select("block").distinct(), "block", "left_semi"
        ).alias("edges")
        relaxed_costs = (
            active_edges.groupBy("block")
            .cogroup(seeds.toDF("seed_block", "node", "cost").groupBy("seed_block"))
            .applyInPandas(_relax_block, f"node {_node_type(edges)}, cost double")
        )
        merged = (
            costs.selectExpr("node", "cost", "cost AS known")
            .unionByName(relaxed_costs, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("known").alias("known"))
            .join(border_flags, "node", "left")
            .selectExpr(
                "node", "cost", "is_border <=> true AND NOT cost <=> known AS improved"
            )
        )
        current = materialize(merged, improved=count_if("improved"))
        if previous is not None:
            previous.discard()
        if not current.metrics["improved"]:
            return current.frame.select("node", "cost")
        costs, previous = current.frame, current


def _propagate_block_rank(
    edges: pd.DataFrame, nodes: pd.DataFrame, precision: float
) -> pd.DataFrame:
    """Propagate residual rank within a block, and return the updated nodes and the rank sent to other blocks."""
    index = pd.Index(nodes["node"])
    src = index.get_indexer(edges["src"])
    dst = index.get_indexer(edges["dst"])
    share = edges["share"].to_numpy()
    is_local = dst >= 0
    residual = nodes["pending"].to_numpy()
    score_delta = np.zeros(len(index))
    while np.abs(residual).max() > precision:
        score_delta += residual
        residual = np.bincount(
            dst[is_local], (residual[src] * share)[is_local], len(index)
        )
    outflow = (
        pd.Series((score_delta[src] * share)[~is_local])
        .groupby(edges["dst"].to_numpy()[~is_local])
        .sum()
    )
    updated_nodes = nodes.assign(score=nodes["score"] + score_delta, pending=residual)
    messages = pd.DataFrame(
        {
            "node": outflow.index,
            "block": -1,
            "score": 0.0,
            "pending": outflow.to_numpy(),
        }
    )
    return pd.concat([updated_nodes, messages]) if len(messages) else updated_nodes


class _AndersonAcceleration:
    """Starts each PageRank iteration from the best linear combination of recent states (Anderson, 1965).

    A state is a ``score`` column and a ``pending`` (residual) column, suffixed by lag. Any combination whose weights
    sum to one is also a valid state, and the residuals' inner products determine which has the smallest residual.
    """

    def __init__(self, num_nodes: int, damping: float):
        self._products = np.array([[float(num_nodes)]])
        self._weights = np.ones(1)
        self._allowance = float(num_nodes)
        self._pace = math.sqrt(damping)

    def mixture(self) -> list[str]:
        """Return SQL for the weighted ``score`` and ``pending`` that start the next iteration."""
        weights = list(enumerate(self._weights.tolist()))
        return [
            " + ".join(f"{weight}D * {name}_{lag}" for lag, weight in weights)
            + f" AS {name}"
            for name in _STATE
        ]

    def aged(self) -> list[str]:
        """Return SQL that shifts the retained states back by one lag."""
        return [
            f"{name}_{lag - 1} AS {name}_{lag}"
            for lag in self._next_ages()[1:]
            for name in _STATE
        ]

    def measures(self) -> dict[str, Column]:
        """Return the aggregates that :meth:`learn` needs from the next state table."""
        products = {
            f"product_{lag}": expr(f"sum(pending_0 * pending_{lag})")
            for lag in self._next_ages()
        }
        return {"mass": expr("sum(abs(pending_0))"), **products}

    def learn(self, metrics: dict[str, float]) -> None:
        """Update the weights. Acceleration pauses if convergence falls below half the rate plain iteration guarantees."""
        size = len(self._next_ages())
        products = np.pad(self._products, (1, 0))[:size, :size]
        products[0] = products[:, 0] = [
            metrics[f"product_{lag}"] for lag in range(size)
        ]
        scale = products.diagonal() ** -0.5
        identity = np.eye(size)
        raw_weights = scale * np.linalg.solve(
            products * np.outer(scale, scale) + _RIDGE * identity, scale
        )
        self._products, self._allowance = products, self._allowance * self._pace
        self._weights = (
            raw_weights / raw_weights.sum()
            if metrics["mass"] <= self._allowance
            else identity[0]
        )

    def _next_ages(self) -> range:
        return range(min(len(self._weights) + 1, _MIXED_STATES))


def _partition_nodes(
    transitions: MaterializedResult, num_blocks: int, block_edges: int
) -> MaterializedResult:
    """Assign each ``node`` to a ``block``.

    Rank converges most slowly along high-share edges, so the nodes they connect are co-located. Components larger than
    a block or a third of the graph are range-partitioned by node id instead.
    """
    endpoints = transitions.frame.selectExpr(
        "stack(2, src, 1, dst, 0) AS (node, edges)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("edges").alias("edges"))
    partition_key = col("node")
    if num_blocks > 1:
        labelled = materialize(
            with_component(
                nodes, transitions.frame.where(col("share") >= _STRONG_SHARE)
            )
        ).frame
        fits = F.sum("edges") <= min(block_edges, transitions.rows // 3)
        nodes = join_lookup(
            labelled,
            materialize(labelled.groupBy("component").agg(fits.alias("fits"))),
            ["component"],
        )
        partition_key = expr("if(fits, component, node)")
    partitioned = nodes.withColumn("home", partition_key).repartitionByRange(
        num_blocks, "home"
    )
    return materialize(partitioned.select("node", spark_partition_id().alias("block")))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    precision: float = 1e-10,
    block_edges: int = 4 * BLOCK_EDGES,
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` for directed edges with a ``weight``. The scores sum to 1.

    Every node starts with one unit of residual (``pending``) rank. Pushing a residual adds it to the node's score
    and propagates a ``damping`` fraction along its outgoing edges. The largest absolute residual bounds the relative
    error of every score, so iteration stops once it is within ``precision``. Random jumps, including those from
    dangling nodes, are uniform over all nodes and only scale the result.

    Each block runs in its own task, and only rank that crosses between blocks needs another iteration.
    """
    input_edges = materialize(edges.select("src", "dst", "weight"))
    out_weights = materialize(
        input_edges.frame.groupBy("src").agg(F.sum("weight").alias("leaving"))
    )
    transitions = input_edges.reshaped(
        join_lookup(input_edges.frame, out_weights, ["src"]).selectExpr(
            "src", "dst", "weight / leaving AS share"
        )
    )
    num_blocks = block_count(input_edges, block_edges)
    nodes = _partition_nodes(transitions, num_blocks, block_edges)
    tagged_edges = join_lookup(
        transitions.frame,
        nodes.reshaped(nodes.frame.toDF("src", "edge_block")),
        ["src"],
    )
    flows = materialize(tagged_edges.withColumn("share", col("share") * damping)).frame

    def propagate_rank(
        block_flows: pd.DataFrame, block_nodes: pd.DataFrame
    ) -> pd.DataFrame:
        # Use a tighter local tolerance: the remaining residual plus incoming rank must be within the precision.
        return _propagate_block_rank(block_flows, block_nodes, precision / 16)

    def group_by_block(df: DataFrame, block_col: str) -> GroupedData:
        return df.repartitionById(num_blocks, block_col).groupBy(block_col)

    states = nodes.frame.selectExpr("node", "block", "0D AS score_0", "1D AS pending_0")
    previous = None
    schema = f"node {_node_type(edges)}, block int, score double, pending double"
    anderson = _AndersonAcceleration(nodes.rows, damping)
    while True:
        mixed = states.selectExpr("node", "block", *anderson.mixture())
        updates = (
            group_by_block(flows, "edge_block")
            .cogroup(group_by_block(mixed, "block"))
            .applyInPandas(propagate_rank, schema)
        )
        with_history = updates.withColumnsRenamed(
            {name: f"{name}_0" for name in _STATE}
        ).unionByName(
            states.selectExpr("node", *anderson.aged()), allowMissingColumns=True
        )
        sums = [
            F.sum(name).alias(name)
            for name in with_history.columns
            if name.startswith(_STATE)
        ]
        merged = with_history.groupBy("node").agg(F.max("block").alias("block"), *sums)
        current = materialize(
            merged,
            pending=F.max(F.abs("pending_0")),
            total=F.sum("score_0"),
            **anderson.measures(),
        )
        if previous is not None:
            previous.discard()
        if not current.rows or current.metrics["pending"] <= precision:
            return current.frame.select(
                "node", (col("score_0") / lit(current.metrics["total"])).alias("score")
            )
        anderson.learn(current.metrics)
        states, previous = current.frame, current
