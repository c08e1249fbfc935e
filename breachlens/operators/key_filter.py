"""A Bloom filter on a batch's keys, used to prune a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAY_MATCH = "_may_match"
# The filter is broadcast and capped at 24 MB. Extra keys only raise the false positive rate.
MAX_BLOCKS = 3 * 2**15
_WORDS_PER_BLOCK = 32
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK
_NUM_HASH_FUNCTIONS = 4


def mark_candidates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], batch_count: int
) -> DataFrame:
    """Add ``MAY_MATCH``: true for every row whose key is in the batch, and for false positives."""
    key_types = {name: stored.schema[name].dataType for name in key}
    digest = xxhash64(*(col(name).try_cast(dtype) for name, dtype in key_types.items()))
    num_blocks = min(batch_count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_index = shiftrightunsigned("_digest", 32) % num_blocks
    word_index = _bit_index(_NUM_HASH_FUNCTIONS) % _WORDS_PER_BLOCK
    mask = lit(0)
    for hash_index in range(_NUM_HASH_FUNCTIONS):
        bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_index(hash_index))
        mask = mask.bitwiseOR(bit)

    words_sql = ", ".join(
        f"bit_or(if(word = {n}, mask, 0))" for n in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = (
        batch.select(digest.alias("_digest"))
        .select(
            block_index.alias("_block"), word_index.alias("word"), mask.alias("mask")
        )
        .groupBy("_block")
        .agg(expr(f"array({words_sql})").alias("_words"))
    )
    hashed = stored.withColumn("_digest", digest).withColumn("_block", block_index)
    all_bits_set = col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    joined = hashed.join(broadcast(bloom_filter), "_block", "left")
    return joined.select(*stored.columns, all_bits_set.alias(MAY_MATCH))


def _bit_index(hash_index: int) -> Column:
    return shiftright("_digest", 6 * hash_index).bitwiseAND(63).cast("int")
