"""Exact, deterministic stratified splits that don't depend on row order.

Each class is ordered by a seeded MD5 digest of the row id. The digest approximates the row's rank,
which avoids a full sort of any class.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, md5, substring, when

from breachlens.functions.evaluation import prevent_pushdown
from breachlens.operators.ordering import with_group_position_by_block

TEST_FRACTION = 0.25
SEED = 42
# The initial search band covers six standard deviations on each side of the expected test cutoff.
BAND_REACH = 3.0

# Enough expansions for the search band to cover every row of any class.
_MAX_BAND_EXPANSIONS = 12
_DIGEST_UPPER_BOUND = "g"
_FOLD_BLOCK_DIGITS = 4


def stratified_split(
    df: DataFrame, id_column: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` (``train`` or ``test``) to rows with unique ids and a 0/1 ``label``.

    The rows with the lowest sort keys in each class form the test set. Only the cutoff key is
    computed, and each row is compared against it, so the full rows are never shuffled.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    counts = (count_if(col("label") == label) for label in (0, 1))
    sizes = dict(enumerate(df.agg(*counts).first()))
    sort_key = _place(id_column, seed)
    sort_keys = df.select("label", prevent_pushdown(sort_key).alias("place"))
    cutoffs = _find_test_cutoffs(
        sort_keys, sizes, allocate_test_counts(sizes, test_share)
    )
    is_test = sort_key <= _value_for_label(cutoffs)
    return df.withColumn("split_name", when(is_test, "test").otherwise("train"))


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate test rows to classes using the largest remainder method.

    The total test size is rounded up, and ties go to the lower label.
    """
    total = sum(class_sizes.values())
    if total == 0:
        return dict.fromkeys(class_sizes, 0)
    test_size = math.ceil(total * Fraction(str(test_share)))
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    ranked = sorted(
        quotas, key=lambda label: (-(test_size * class_sizes[label] % total), label)
    )
    for label in ranked[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_stratified_folds(
    df: DataFrame, id_column: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin per class in the split's sort order."""
    keyed = df.withColumn("_place", _place(id_column, seed))
    block = substring("_place", 1, _FOLD_BLOCK_DIGITS)
    numbered = with_group_position_by_block(keyed, ["label"], ["_place"], block=block)
    fold = ((col("position") - 1) % num_folds).cast("int")
    return numbered.withColumn("fold", fold).drop("_place", "position", "group_size")


def _place(id_column: str, seed: int) -> Column:
    """Build a string sort key that orders rows by digest, then by id."""
    return concat(md5(concat(lit(f"{seed}:"), id_column)), id_column)


def _find_test_cutoffs(
    sort_keys: DataFrame, sizes: Mapping[int, int], quotas: Mapping[int, int]
) -> dict[int, str]:
    """Return the sort key of the last test row for each class that has test rows.

    Digests are uniformly distributed, so the cutoff among n rows can be estimated to within about
    sqrt(n) rows. Only rows in that band are sorted; rows below it are just counted. If the cutoff
    falls outside the band, the search is retried with a wider one.
    """
    targets = {label: quota for label, quota in quotas.items() if quota > 0}
    sort_key = col("place")
    running_count = F.sum("count").over(Window.partitionBy("label").orderBy("place"))
    for reach in (BAND_REACH * 8**attempt for attempt in range(_MAX_BAND_EXPANSIONS)):
        lower, upper = (
            _estimate_digest_bound(sizes, targets, sign * reach) for sign in (-1, 1)
        )
        cutoff_rows = (
            sort_keys.filter(sort_key < upper)
            .groupBy("label", when(sort_key >= lower, sort_key).alias("place"))
            .count()
            .withColumn("surplus", running_count - _value_for_label(targets))
            .filter(sort_key.isNotNull() & col("surplus").between(0, col("count") - 1))
        )
        cutoffs = dict(cutoff_rows.select("label", "place").collect())
        if len(cutoffs) == len(targets):
            return cutoffs
    raise ValueError("Rows without an id cannot be split")


def _estimate_digest_bound(
    sizes: Mapping[int, int], quotas: Mapping[int, int], reach: float
) -> Column:
    """Estimate the digest at rank ``quota + reach * sqrt(size)`` for each class."""
    bounds = {}
    for label, quota in quotas.items():
        quantile = max(0.0, quota / sizes[label] + reach / math.sqrt(sizes[label]))
        bounds[label] = (
            f"{int(quantile * 16**12):012x}" if quantile < 1 else _DIGEST_UPPER_BOUND
        )
    return _value_for_label(bounds)


def _value_for_label(values: Mapping[int, object]) -> Column:
    negative, positive = (lit(values.get(label)) for label in (0, 1))
    return when(col("label") == 0, negative).when(col("label") == 1, positive)
