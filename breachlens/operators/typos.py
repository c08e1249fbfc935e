"""Build graph edges between strings that differ by one insertion, deletion or substitution."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, xxhash64


def build_typo_edges(df: DataFrame, text_column: str) -> DataFrame:
    """Return edges ``(a, b)`` between distinct strings at edit distance 1.

    Not every pair is emitted, but the connected components are the same as for all pairs.

    Two strings differ by one substitution if deleting the same position makes them equal, and by
    one deletion if deleting a character from one gives the other. Strings are therefore matched on
    their single-deletion variants. Candidates are found by variant hash, computed in constant time
    from prefix sums, so the cost is linear in string length. The few candidates are then verified
    by string comparison.
    """
    with_ids = df.select(
        col(text_column).alias("a"), xxhash64(text_column).alias("text_id")
    )
    schema = "text_id long, hash long, gap long, place long"
    hashed = with_ids.mapInArrow(_make_variant_hasher(), schema)
    hash_window = Window.partitionBy("hash", "place")
    can_link = (col("place") > 0) | (F.min("gap").over(hash_window) == 0)
    is_candidate = can_link & (count("*").over(hash_window) > 1)
    candidates = hashed.withColumn("meets", is_candidate).filter("meets")
    variant = expr("concat(left(a, gap - 1), substring(a, gap + 1))")
    window = Window.partitionBy("variant", "place").orderBy("gap", "a")
    edges = (
        candidates.join(with_ids, "text_id")
        .withColumn("variant", variant)
        .withColumns(
            {"b": first("a").over(window), "first_gap": first("gap").over(window)}
        )
    )
    return edges.filter("a != b AND first_gap = place").select("a", "b")


def _make_variant_hasher() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function that hashes each string and its deletion variants.

    The closure is serialized by value, so executors don't need this package installed.

    ``gap`` is the 1-based deleted position, or 0 for the original string. ``place`` is part of the
    match key: it equals ``gap`` for substitutions, and is 0 for deletions, which match against
    original strings. Deletion rows are emitted once per run of identical characters.
    """
    base = 0x9E3779B97F4A7C15

    def hash_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch["a"].to_pylist(), batch["text_id"].to_numpy()
            lengths = np.array([len(text) for text in texts], np.int64)
            ends = np.cumsum(lengths)
            row_idx = np.repeat(np.arange(len(texts)), lengths)
            starts = ends - lengths
            char_codes = np.frombuffer(
                "".join(texts).encode("utf-32-le"), "<u4"
            ) + np.uint64(1)
            gaps = np.arange(len(char_codes)) - starts[row_idx] + 1
            powers = np.full(lengths.max(initial=0) + 1, base, np.uint64).cumprod()
            sums = np.insert(np.cumsum(char_codes * powers[gaps]), 0, 0)
            prefix = sums[:-1] - sums[starts][row_idx]
            suffix = sums[ends][row_idx] - sums[1:]
            variant_hashes = (prefix + suffix * np.uint64(pow(base, -1, 2**64))).view(
                np.int64
            )
            text_hashes = (sums[ends] - sums[starts]).view(np.int64)
            new_run = (gaps == 1) | (char_codes != np.roll(char_codes, 1))
            for columns in (
                (ids, text_hashes, 0 * ids, 0 * ids),
                (ids[row_idx], variant_hashes, gaps, gaps),
                (
                    ids[row_idx[new_run]],
                    variant_hashes[new_run],
                    gaps[new_run],
                    0 * gaps[new_run],
                ),
            ):
                yield pa.record_batch(
                    list(columns), ["text_id", "hash", "gap", "place"]
                )

    return hash_variants
