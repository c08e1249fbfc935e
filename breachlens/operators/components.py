"""Connected components, and sparse edge lists that avoid generating all pairs within a group."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    when,
    xxhash64,
)

from breachlens.operators.skew import Salting
from breachlens.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def build_proximity_edges(
    df: DataFrame,
    node_col: str,
    group: Sequence[str],
    position: Column | None = None,
    reach: int = 0,
) -> DataFrame:
    """Build edges ``(a, b)`` connecting a group's nodes with positions at most ``reach`` apart.

    This yields the same components as all such pairs would, with about one edge per node. Without
    a position, the whole group is connected. A skewed group is first connected within salt buckets,
    and the buckets are then connected through one node per bucket and position.
    """
    nodes = df.select(
        *group,
        col(node_col).alias("a"),
        (lit(0) if position is None else position).alias("_at"),
    )
    salting = Salting.measure(nodes, group)
    salted = nodes.withColumn("_salt", salting.salt("a"))
    edges = _link_to_session_starts(salted, [*group, "_salt"], reach)
    if not salting.crowded:
        return edges
    buckets = salted.filter(salting.is_crowded()).groupBy(*group, "_salt", "_at")
    return edges.union(
        _link_to_session_starts(buckets.agg(F.min("a").alias("a")), group, reach)
    )


def with_component_aggregates(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add columns that aggregate over each node's connected component.

    ``aggregates`` maps each new column to ``sum``, ``min`` or ``max`` and its input expression. An
    isolated node is its own component and takes the expression's value unaggregated.
    """
    membership = connected_components(edges).withColumnRenamed("node", node_col)
    labeled = materialize(nodes.join(membership, node_col, "left"), "nodes")
    connected = labeled.filter(isnotnull("component"))
    per_component = connected.groupBy("component").agg(
        *(agg_func(expr).alias(name) for name, (agg_func, expr) in aggregates.items())
    )
    isolated = labeled.filter(isnull("component")).withColumns(
        {name: expr for name, (_, expr) in aggregates.items()}
    )
    enriched = Salting.measure(connected, ["component"]).join(
        connected, per_component, node_col
    )
    return enriched.unionByName(isolated).drop("component")


def connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the edge list ``(a, b)``.

    A component's ID is an arbitrary member. In each iteration, every task contracts the nodes
    connected by its local edges. A node seen by several tasks then connects their roots, producing
    a smaller graph for the next iteration. Even a long chain loses about a third of its edges per
    iteration, so the iteration count is logarithmic in its length. Each iteration is materialized
    to the scratch directory.
    """
    mappings = []
    while True:
        merged = materialize(
            merge_local_components(edges, len(mappings), links_per_chunk), "components"
        )
        mappings.append(merged.filter(col("root") == col("component")).drop("root"))
        edges = merged.filter(col("root") != col("component")).select(
            col("root").alias("a"), col("component").alias("b")
        )
        edge_count = edges.count()
        if edge_count == 0:
            break
        num_partitions = math.ceil(edge_count / links_per_chunk)
        edges = edges.distinct().repartitionByRange(num_partitions, "b", "a")
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = resolved.toDF("component", "_merged_into")
        joined = Salting.measure(mapping, ["component"]).join(
            mapping, next_mapping, "node", "left"
        )
        component = coalesce("_merged_into", "component").alias("component")
        resolved = materialize(joined.select("node", component), "components")
    return resolved


def merge_local_components(
    edges: DataFrame, seed: int, links_per_chunk: int
) -> DataFrame:
    """Return each ``node`` with every chunk-local ``root``, and the first by rank as ``component``.

    Nodes are ranked by a hash reseeded on every iteration, so no ID ordering can slow convergence.
    """
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    # Sort for determinism: a retried task must produce the same chunks and roots.
    ranked = edges.select("a", "b").sortWithinPartitions("b", "a").withColumns(ranks)
    roots = ranked.mapInArrow(
        _make_chunk_merger(links_per_chunk), f"node {node_type}, root {node_type}"
    )
    rank_window = Window.partitionBy("node").orderBy(
        xxhash64(lit(seed), "root"), "root"
    )
    distinct_roots = roots.repartition("node").distinct()
    return distinct_roots.withColumn("component", first("root").over(rank_window))


def _link_to_session_starts(
    nodes: DataFrame, group: Sequence[str], reach: int
) -> DataFrame:
    # Sorting by a hash first is much faster for keys with a common prefix, such as URLs.
    window = Window.partitionBy("_hash", *group).orderBy("_at", "a")
    gap = col("_at") - lag("_at").over(window)
    return (
        nodes.withColumn("_hash", xxhash64(*group))
        .withColumn("b", when(gap.isNull() | (gap > reach), col("a")))
        .withColumn("b", last("b", ignorenulls=True).over(window))
        .filter(col("a") != col("b"))
        .select("a", "b")
    )


def _make_chunk_merger(
    links_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that runs union-find on each chunk of edges.

    The closure is serialized by value, so executors don't need this package installed.
    """

    def find_roots(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.chunked_array(
            chunk["a"].chunks + chunk["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            a, b = root[a], root[b]
        return pa.table({"node": nodes, "root": nodes.take(root)}).to_batches()

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += batch.num_rows
            if size >= links_per_chunk:
                yield from find_roots(pa.Table.from_batches(chunk))
                chunk, size = [], 0
        if size > 0:
            yield from find_roots(pa.Table.from_batches(chunk))

    return merge_chunks
