"""Near-duplicate clustering: connected components over verified Order MinHash candidate pairs.

Texts in the same LSH bucket are candidates, but the pairs in a bucket are never enumerated. The
resulting clusters are still the same as if every pair had been aligned:

1. Collapse exact duplicates into a single node.
2. Align each bucket's members with its most central member (the pivot). This resolves most buckets.
3. For buckets that still span multiple components, generate more candidates by prefix filtering:
   similar texts must share one of their rarest shingles. Texts that merely share a passage are
   never compared.

Steps 2 and 3 assign nodes to blocks, keyed by ``host``, in which probe nodes are compared with
target nodes. Each block is split into tiles of bounded size to spread large blocks over many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from breachlens.llm.arrays import to_binary_array, to_list_array
from breachlens.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    semi_join_documents,
    document_key,
    select_texts,
    without,
)
from breachlens.llm.order_minhash import OrderMinHash
from breachlens.llm.tasks import Columns, map_slices
from breachlens.llm.words import Words
from breachlens.operators.components import EDGES_PER_CHUNK, connected_components
from breachlens.operators.skew import Salting, join_lookup_table, unique_column_name
from breachlens.scratch import materialize

# Approximate number of words on each side (probe and target) of a tile.
TILE_WORDS = 100_000


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, the ``document`` key, ``class_id``, ``class_size`` and ``keep`` per row.

    Each cluster is identified by its smallest id, and that document is flagged ``keep``. Case and
    punctuation are ignored. A text with no words clusters only with identical texts, and null is
    treated as empty. Rows that share an id are distinguished by text, null ids sort last, and
    duplicate rows get identical results.
    """
    sketches = materialize(_sketches(documents, method), "sketches")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "document")
    nodes = sketches.groupBy("digest").agg(
        F.min(sort_key).alias("leader"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    entries = nodes.select("node", explode("keys").alias("bucket"))
    bucket_salting = Salting.measure(entries, ["bucket"])
    members = _bucket_members(entries, bucket_salting)
    words = _hash_node_words(
        documents, nodes.join(members.select("node").distinct(), "node")
    )
    edges = _find_similar_pairs(_pivot_candidates(members), words, method)
    components = _find_components(edges)
    candidates = _prefix_filter_candidates(
        _find_unresolved_nodes(members, components, bucket_salting), words, method
    )
    extra_edges = _find_similar_pairs(candidates, words, method)
    if not extra_edges.isEmpty():
        components = _find_components(edges.union(extra_edges))

    clustered = join_lookup_table(
        sketches.drop("keys"),
        _summarize_clusters(nodes, components),
        "digest",
        "document",
        "left",
    )
    leader = coalesce("leader", sort_key)
    return clustered.select(
        "doc_id",
        "document",
        leader["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (leader["document"] == col("document")).alias("keep"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    clustered = cluster_near_duplicates(documents, method).filter("class_size > 1")
    row_counts = clustered.groupBy("document", "keep").count()
    duplicates = materialize(
        row_counts.filter(~col("keep") | (col("count") > 1)), "duplicates"
    )
    key_col = unique_column_name(documents, "document")
    tied_rows = semi_join_documents(documents, duplicates.filter("keep")).withColumn(
        key_col, document_key()
    )
    return without(documents, duplicates).union(
        tied_rows.dropDuplicates([key_col]).drop(key_col)
    )


def _sketches(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist())
        keys = [
            method.sketch(method.shingles(words.of_text(row)))
            for row in range(len(batch))
        ]
        passthrough = {name: batch[name] for name in ("doc_id", "document", "digest")}
        return {
            **passthrough,
            "keys": to_list_array(np.concatenate(keys), list(map(len, keys))),
        }

    key_cols = {"document": document_key(), "digest": unhex(md5("text"))}
    schema = f"doc_id bigint, document {DOCUMENT_KEY_TYPE}, digest binary, keys array<bigint>"
    return map_slices(
        select_texts(documents).withColumns(key_cols), sketch_batch, schema
    )


def _bucket_members(entries: DataFrame, bucket_salting: Salting) -> DataFrame:
    """Return ``bucket``, ``node``, ``centrality`` and ``pivot`` for buckets with multiple nodes.

    The pivot is the member with the largest total bucket size. Among edited copies of a text, that
    is the one closest to the original, so their buckets usually select the same pivot.
    """
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = bucket_salting.join(entries, bucket_sizes, "node").select(
        "bucket", "node", centrality
    )
    members = materialize(members, "members")
    pivot = max_by("node", struct("centrality", "node")).alias("pivot")
    with_pivots = bucket_salting.join(
        members, members.groupBy("bucket").agg(pivot), "node"
    )
    return materialize(with_pivots, "members")


def _hash_node_words(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its word count and its ``words`` as 32-bit hashes."""

    def hash_words(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist())
        lengths = np.diff(words.offsets)
        return {
            "node": batch["node"],
            "length": lengths,
            "words": to_binary_array(words.hashes, lengths),
        }

    node_lookup = materialize(nodes.select("leader.document", "node"), "candidates")
    texts = select_texts(documents).select(document_key().alias("document"), "text")
    texts = (
        join_lookup_table(texts, node_lookup, "document", "document")
        .drop("document")
        .dropDuplicates(["node"])
    )
    words = map_slices(texts, hash_words, "node long, length long, words binary")
    return materialize(words, "words")


def _pivot_candidates(members: DataFrame) -> DataFrame:
    """Build candidate blocks that compare each pivot with the other members of its buckets."""
    is_pivot = col("node") == col("host")
    candidates = members.select(col("pivot").alias("host"), "node").distinct()
    return candidates.withColumns(
        {"component": col("node"), "probes": is_pivot, "probed": ~is_pivot}
    )


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, bucket_salting: Salting
) -> DataFrame:
    """Return nodes that share a bucket with another component, ignoring the bucket's pivot."""
    labeled = members.filter("node != pivot").join(components, "node", "left")
    labeled = labeled.withColumn("component", coalesce("component", "node"))
    mixed_buckets = (
        labeled.groupBy("bucket").agg(_has_multiple_components()).filter("is_mixed")
    )
    nodes = bucket_salting.join(labeled, mixed_buckets, "node", "semi")
    return nodes.select("node", "component", "centrality").distinct()


def _prefix_filter_candidates(
    nodes: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Build candidate blocks that cover every similar pair of nodes from different components.

    Uses prefix filtering (Chaudhuri et al., 2006). Similar nodes have a minimum shingle overlap, so
    with each node's shared shingles sorted by descending frequency, the pair's rarest common
    shingle ranks at or beyond that overlap in both. A shingle's block (``host``) is the component
    of its most central node. Members of that component do not need to act as probes.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles = _compute_shingles(batch["words"], method)
        shingle_lists = to_list_array(
            np.concatenate(shingles).view(np.int64), list(map(len, shingles))
        )
        return {**{name: batch[name] for name in node_cols}, "shingles": shingle_lists}

    node_cols = nodes.columns
    schema = f"{nodes.schema.toDDL()}, shingles array<bigint>"
    shingle_lists = materialize(
        map_slices(words.join(nodes, "node"), shingle_batch, schema, "words"),
        "shingles",
    )
    shingles = shingle_lists.selectExpr(
        *node_cols, "size(shingles) AS total", "explode(shingles) AS shingle"
    )
    block_key = max_by("component", struct("centrality", "node")).alias("host")
    shingle_stats = shingles.groupBy("shingle").agg(
        _has_multiple_components(), block_key, count("*").alias("frequency")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    return (
        Salting.measure(shingles, ["shingle"])
        .join(shingles, shingle_stats.filter("is_mixed"), "node")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") / col("total") >= method.similarity)
        .select("host", "node", "component")
        .distinct()
        .withColumns({"probes": col("component") != col("host"), "probed": lit(True)})
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")


def _find_similar_pairs(
    candidates: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges ``(a, b)`` between similar probe and target nodes within each block.

    Both sides are partitioned, and each pair of a probe and a target partition forms a tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("node", "ascending"), ("probes", "ascending")])
        components = tile["component"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        pairs = method.join_components(
            _compute_shingles(tile["words"], method), components, is_probe
        )
        a, b = tile["node"].to_numpy()[np.array(list(pairs), np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    def count_partitions(role_col: str) -> Column:
        return ceil(F.sum(when(col(role_col), col("length"))) / TILE_WORDS)

    def hash_or_replicate(count_col: str, should_hash: Column) -> Column:
        hash_partition = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(should_hash, hash_partition).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    candidates = materialize(candidates.join(words.drop("words"), "node"), "seats")
    grid_dims = count_partitions("probes").alias("rows"), count_partitions(
        "probed"
    ).alias("columns")
    blocks = candidates.groupBy("host").agg(*grid_dims)
    candidates = Salting.measure(candidates, ["host"]).join(
        candidates, blocks.dropna(), "node"
    )
    roles = array(when(col("probes"), True), when(col("probed"), False))
    tiles = (
        candidates.withColumn("probes", explode(array_compact(roles)))
        .withColumn("row", hash_or_replicate("rows", col("probes")))
        .withColumn("column", hash_or_replicate("columns", ~col("probes")))
        .join(words.drop("length"), "node")
        .groupBy("host", "row", "column")
    )
    return materialize(tiles.applyInArrow(verify_tile, "a long, b long"), "links")


def _find_components(edges: DataFrame) -> DataFrame:
    """Coalesce the many small edge files and find components. Larger tasks mean fewer passes."""
    return connected_components(edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1))


def _summarize_clusters(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest``, ``leader`` and ``class_size`` for texts in clusters with multiple rows."""
    clustered = nodes.drop("keys").join(components, "node", "left")
    clustered = clustered.filter(isnotnull("component") | (col("copies") > 1))
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "node")), "linked"
    )
    cluster_stats = clustered.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("class_size")
    )
    digests = clustered.select("digest", "component")
    clusters = Salting.measure(digests, ["component"]).join(
        digests, cluster_stats, "digest"
    )
    return materialize(clusters.drop("component"), "classes")


def _compute_shingles(words: pa.Array, method: OrderMinHash) -> list[np.ndarray]:
    return [
        method.shingles(np.frombuffer(hashes, "<u4")) for hashes in words.to_pylist()
    ]
