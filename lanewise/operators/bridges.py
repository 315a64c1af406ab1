"""Find the bridges of a large graph and the number of nodes each one disconnects.

The edges are partitioned into blocks, and each task contracts its block to the paths between its *border* nodes,
which is all that other blocks depend on. An edge on a cycle within the block is not a bridge, so the cycle's nodes
are merged. A branch with no border node is pruned, as its bridges and their side sizes are known locally. In a chain
of the remaining edges, either all are bridges or none is, so the chain is contracted to one edge. The contracted
blocks form a much smaller graph, which is solved recursively.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.operators.graphs import BLOCK_EDGES, block_count
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

# Pickle the block solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Edge(NamedTuple):
    """An edge representing a chain with ``inner`` interior nodes. A self-loop only adds them to its node's weight."""

    edge: int | None
    src: object
    dst: object
    inner: int


class _EdgeMapping(NamedTuple):
    """Mapping from an edge to the contracted chain ``via`` that contains it.

    The edge is a bridge if the chain is one, or unconditionally if ``via`` is None. ``forward`` is its direction
    along the chain, and ``before`` and ``after`` are the node counts on either side of it.
    """

    edge: int
    via: int | None
    forward: bool
    before: int
    after: int | None


def _two_edge_connected_components(edges: list[_Edge]) -> dict:
    """Map each node to the first visited node of its two-edge-connected component, using Tarjan's algorithm."""
    adjacency = defaultdict(list)
    for index, edge in enumerate(edges):
        adjacency[edge.src].append((edge.dst, index))
        adjacency[edge.dst].append((edge.src, index))
    preorder = {}
    lowlink = {}
    component_roots = {}
    unassigned = []

    def visit(node: object, parent_edge: int | None) -> tuple:
        preorder[node] = lowlink[node] = len(preorder)
        unassigned.append(node)
        return node, parent_edge, iter(adjacency[node])

    for root in adjacency:
        stack = [] if root in preorder else [visit(root, None)]
        while stack:
            node, parent_edge, neighbours = stack[-1]
            for neighbour, index in neighbours:
                if neighbour not in preorder:
                    stack.append(visit(neighbour, index))
                    break
                if index != parent_edge:
                    lowlink[node] = min(lowlink[node], preorder[neighbour])
            else:
                stack.pop()
                while lowlink[node] == preorder[node] and node not in component_roots:
                    component_roots[unassigned.pop()] = node
                if stack:
                    lowlink[stack[-1][0]] = min(lowlink[stack[-1][0]], lowlink[node])
    return component_roots


class _BridgeForest:
    """A block with its cycles contracted. A node's ``weight`` is the number of original nodes it represents."""

    def __init__(self, edges: list[_Edge], border: set):
        roots = _two_edge_connected_components(edges)
        # Prefer a border node as a component's label. Its other border nodes stay attached by two parallel edges.
        border_labels = {roots[node]: node for node in sorted(border)}
        labels = {node: border_labels.get(root, root) for node, root in roots.items()}
        self.border, self.ways = border, defaultdict(dict)
        self.ties = [
            _Edge(None, node, labels[node], 0)
            for node in border
            if labels[node] != node
        ]
        self.weight = Counter(
            label
            for node, label in labels.items()
            if node == label or node not in border
        )
        for edge in edges:
            src, dst = labels[edge.src], labels[edge.dst]
            if src == dst:
                self.weight[src] += edge.inner
            else:
                self.ways[src][dst], self.ways[dst][src] = (edge, True), (edge, False)

    def shrunken(self) -> Iterator[_Edge | _EdgeMapping]:
        yield from self._prune_branches()
        chain_nodes = {
            node for node, neighbours in self.ways.items() if len(neighbours) == 2
        } - self.border
        for node in self.ways.keys() - chain_nodes:
            while self.ways[node]:
                yield from self._contract_chain(node, chain_nodes)
        yield from 2 * self.ties
        yield from (
            _Edge(None, node, node, weight - 1)
            for node, weight in self.weight.items()
            if weight > 1
        )

    def _leave(self, node: object) -> tuple[object, _Edge, bool]:
        """Remove one edge incident to ``node`` and return the neighbour, the edge and its direction."""
        neighbour, (edge, forward) = self.ways[node].popitem()
        del self.ways[neighbour][node]
        return neighbour, edge, forward

    def _prune_branches(self) -> Iterator[_EdgeMapping]:
        for node in list(self.weight):
            while (
                node in self.weight
                and node not in self.border
                and len(self.ways[node]) <= 1
            ):
                weight = self.weight.pop(node)
                if self.ways[node]:
                    node, edge, forward = self._leave(node)
                    self.weight[node] += weight + edge.inner
                    yield _EdgeMapping(edge.edge, None, forward, weight, None)

    def _contract_chain(
        self, start: object, chain_nodes: set
    ) -> Iterator[_Edge | _EdgeMapping]:
        node, chain_edges, inner_count = start, [], 0
        while not chain_edges or node in chain_nodes:
            node, edge, forward = self._leave(node)
            chain_edges.append((edge, forward, inner_count))
            inner_count += edge.inner + (
                self.weight.pop(node) if node in chain_nodes else 0
            )
        chain_id = next(
            (edge.edge for edge, _, _ in chain_edges if edge.edge is not None), None
        )
        yield _Edge(chain_id, start, node, inner_count)
        for edge, forward, before in chain_edges:
            yield _EdgeMapping(
                edge.edge, chain_id, forward, before, inner_count - before - edge.inner
            )


def _contract_block(block: pa.Table, schema: pa.Schema) -> pa.Table:
    edges = list(map(_Edge, *(block[name].to_pylist() for name in _Edge._fields)))
    border = {
        node
        for end in ("src", "dst")
        for node in block[end].filter(block[f"{end}_on_border"]).to_pylist()
    }
    return pa.Table.from_pylist(
        [row._asdict() for row in _BridgeForest(edges, border).shrunken()], schema
    )


def _compute_bridge_sides(
    edges: MaterializedResult, max_blocks: int, block_edges: int
) -> DataFrame:
    """Return each bridge's ``edge`` id and the number of ``nodes`` on one side: ``src`` if ``at_src``, else ``dst``."""
    num_blocks = min(max_blocks, block_count(edges, block_edges))
    partitioned = edges.frame.repartitionByRange(
        num_blocks, least("src", "dst"), greatest("src", "dst")
    )
    tagged_edges = materialize(
        partitioned.withColumn("block", spark_partition_id())
    ).frame
    blocks_by_node = tagged_edges.selectExpr(
        "explode(array(src, dst)) AS node", "block"
    ).groupBy("node")
    border = materialize(
        blocks_by_node.agg(expr("min(block) < max(block) AS on_border")).where(
            "on_border"
        )
    )
    for end in ("src", "dst"):
        tagged_edges = join_lookup(
            tagged_edges,
            border.reshaped(border.frame.toDF(end, f"{end}_on_border")),
            [end],
            "left",
        )

    mapping_schema = StructType.fromDDL(
        "via bigint, forward boolean, before bigint, after bigint"
    )
    schema = StructType([*edges.frame.schema.toNullable(), *mapping_schema])
    arrow_schema = to_arrow_schema(schema)
    contracted = materialize(
        tagged_edges.groupBy("block").applyInArrow(
            lambda block: _contract_block(block, arrow_schema), schema
        ),
        undecided=count("via"),
    )
    confirmed_bridges = contracted.frame.where(
        "src IS NULL AND via IS NULL AND edge IS NOT NULL"
    )
    sides = confirmed_bridges.selectExpr("edge", "forward AS at_src", "before AS nodes")
    if not contracted.metrics["undecided"]:
        return sides
    reduced = materialize(
        contracted.frame.where("src IS NOT NULL").select(*_Edge._fields)
    )
    chains = materialize(
        _compute_bridge_sides(
            reduced, max(1, num_blocks // 2), block_edges
        ).withColumnRenamed("edge", "via")
    )
    chain_edges = join_lookup(contracted.frame, chains, ["via"])
    return sides.union(
        chain_edges.selectExpr(
            "edge", "at_src = forward", "nodes + if(at_src, before, after)"
        )
    )


def find_bridges(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each bridge's ``edge`` id and the number of ``nodes`` on one side of it.

    Expects undirected ``src``-``dst`` edges with a unique ``edge`` id. Blocks are range-partitioned by node id. If ids
    sort by location, as on a road network, there are few border nodes and no task holds more than ``block_edges``
    edges. Regardless of id order, the number of blocks at least halves at each level of recursion.
    """
    input_edges = materialize(
        edges.selectExpr("bigint(edge) AS edge", "src", "dst", "0L AS inner")
    )
    return _compute_bridge_sides(
        input_edges, max(1, input_edges.rows), block_edges
    ).select("edge", "nodes")
