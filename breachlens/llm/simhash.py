"""SimHash fingerprinting (Charikar, 2002) and block-table search (Manku et al., 2007).

Uses only built-in Spark functions, so everything runs in generated code.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)

from breachlens.llm.corpus import sanitize_text
from breachlens.operators.skew import Salting, join_lookup_table
from breachlens.scratch import materialize

BITS = 64
# Terms are weighted by byte length, as long words are rare. The cap stops one term from dominating.
MAX_TERM_WEIGHT = 32
# Buckets with more distinct fingerprints than this are split on additional blocks.
MAX_BUCKET = 1024
# Number of blocks per table key. A radius of 3 yields 20 tables with keys of about 32 bits.
_KEY_BLOCKS = 3


def fingerprints(texts: DataFrame, key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the key columns and a 64-bit SimHash ``fingerprint`` of each full ``text``.

    Terms are lowercased word bigrams. A bit is set if the term occurrences whose hashes have that
    bit set make up more than half of the total weight. Weights are aggregated map-side, so only
    one row of sums per text is shuffled.

    Null texts and texts without words get fingerprint 0. Null keys are preserved. Rows are
    deduplicated on key and text, and other columns are ignored.
    """
    words = regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    key_aliases = [f"key_{i}" for i in range(len(key))]
    words_df = texts.select(*key, xxhash64(sanitize_text()), words).toDF(
        *key_aliases, "text_hash", "word"
    )
    next_words = F.slice("word", 2, size("word")).alias("next_word")
    terms_df = words_df.select(
        *key_aliases, "text_hash", inline_outer(arrays_zip("word", next_words))
    )
    term_bytes = sum(
        coalesce(octet_length(word), lit(0)) for word in ("word", "next_word")
    )
    weight = least(term_bytes, lit(MAX_TERM_WEIGHT))
    weighted_df = terms_df.withColumns(
        {"term": xxhash64("word", "next_word"), "weight": weight}
    )
    bit_sums = [
        expr(f"sum(((term >> {bit}) & 1) * weight) AS for_{bit}") for bit in range(BITS)
    ]
    sums_df = weighted_df.groupBy(*key_aliases, "text_hash").agg(
        F.sum("weight").alias("total"), *bit_sums
    )
    bits = [f"(bigint(2 * for_{bit} > total) << {bit})" for bit in range(BITS)]
    return sums_df.select(*key_aliases, expr(" | ".join(bits))).toDF(
        *key, "fingerprint"
    )


def distance(a: str, b: str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    return bit_count(col(a).bitwiseXOR(col(b)))


def hamming_similarity(a: str, b: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - distance(a, b) / BITS


def find_near_pairs(df: DataFrame, radius: int = 3) -> DataFrame:
    """Find distinct ``fingerprint`` pairs ``a < b`` whose ``distance`` is at most ``radius``.

    Fingerprints are split into blocks. A matching pair differs in at most ``radius`` blocks, so it
    collides in a table keyed on other blocks. Masking the key blocks replaces permuting them to
    the front. Oversized buckets are split the same way on the remaining bits, which bounds the
    work per fingerprint without missing any pairs. Nulls are ignored.
    """
    table_masks = _build_key_masks(0, radius, _KEY_BLOCKS)
    distinct_df = materialize(
        df.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    entries = distinct_df.withColumn("table", explode(_long_array_literal(table_masks)))
    entries = _split_oversized_buckets(entries.withColumn("mask", col("table")), radius)
    diff_bits = col("a").bitwiseXOR(col("b"))
    first_table = coalesce(
        *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in table_masks)
    )
    left, right = (entries.withColumnRenamed("fingerprint", side) for side in "ab")
    # Spark estimates one entry per fingerprint and would broadcast all tables without the hint.
    return (
        left.join(right.hint("merge"), "bucket")
        .filter((col("a") < col("b")) & (distance("a", "b") <= radius))
        .filter(col("bucket.table") == first_table)
        .select("a", "b", distance("a", "b").alias("distance"))
        .distinct()
    )


def with_neighbor_count(df: DataFrame, spread_by: str, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within ``radius``.

    Duplicate fingerprints are aggregated and searched only once. ``spread_by`` is the column used
    to salt the join and should vary among rows with the same fingerprint.
    """
    group_sizes = materialize(df.groupBy("fingerprint").count(), "fingerprint-sizes")
    directions = [
        struct(col(src).alias("own"), col(dst).alias("fingerprint"))
        for src, dst in ("ab", "ba")
    ]
    symmetric_pairs = find_near_pairs(group_sizes, radius).select(
        inline(array(*directions))
    )
    neighbors = symmetric_pairs.join(group_sizes.hint("merge"), "fingerprint")
    counts = group_sizes.union(neighbors.select("own", "count")).groupBy("fingerprint")
    counts = counts.agg((F.sum("count") - 1).alias("n_near")).hint("merge")
    df = df.drop("n_near")
    joined_df = Salting.measure(df, ["fingerprint"]).join(df, counts, spread_by, "left")
    return joined_df.select(*df.columns, "n_near")


def _split_oversized_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Repeatedly split oversized buckets and return ``bucket`` and ``fingerprint`` per entry."""
    key = col("fingerprint").bitwiseAND(col("mask")).alias("key")
    finalized_dfs = []
    while True:
        entries = entries.select(
            struct("table", "mask", key).alias("bucket"), "fingerprint"
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_df = materialize(
            bucket_sizes.filter(col("count") > MAX_BUCKET).drop("count"), "crowded"
        )
        masks = [
            mask for (mask,) in oversized_df.select("bucket.mask").distinct().collect()
        ]
        refined_masks = {mask: _build_key_masks(mask, radius, 1) for mask in masks}
        if not any(refined_masks.values()):
            return reduce(DataFrame.union, [*finalized_dfs, entries])
        finalized_dfs.append(
            join_lookup_table(entries, oversized_df, "bucket", "fingerprint", "anti")
        )
        mask_cases = (
            when(col("bucket.mask") == m, _long_array_literal(refined_masks[m] or [m]))
            for m in masks
        )
        entries = join_lookup_table(
            entries, oversized_df, "bucket", "fingerprint", "semi"
        ).select(
            "bucket.table", explode(coalesce(*mask_cases)).alias("mask"), "fingerprint"
        )
        entries = materialize(entries.distinct(), "split-buckets")


def _build_key_masks(base_mask: int, radius: int, key_blocks: int) -> list[int]:
    """Extend ``base_mask`` with each combination of key blocks. Empty if too few bits remain."""
    free_bits = [1 << bit for bit in range(BITS) if not base_mask >> bit & 1]
    n_blocks = radius + key_blocks
    blocks = (
        [sum(free_bits[block::n_blocks]) for block in range(n_blocks)]
        if len(free_bits) >= n_blocks
        else []
    )
    masks = (base_mask | sum(selected) for selected in combinations(blocks, key_blocks))
    return [(mask + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1) for mask in masks]


def _long_array_literal(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<bigint>")
