"""Column-level diff between two versions of a table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from breachlens.functions.numbers import null_to_zero, widen_to_decimal
from breachlens.operators.merging import filter_by_batch_keys
from breachlens.scratch import materialize
from breachlens.tables import Table

# Absolute tolerance for comparing doubles.
TOLERANCE = 1e-9

_SIDES = ("old", "new")


def column_differences(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Return added, removed and changed row counts, and old and new totals, per value column.

    Comparisons are null-safe. True counts as 1 in a total; string, date and timestamp columns have
    null totals.

    The versions are joined eagerly, with a single 64-bit hash in place of each row's string
    columns. The strings themselves are shuffled and compared only where the hashes differ.
    """
    string_cols = [name for name in table.values if table.columns[name] == "string"]
    non_string_cols = [name for name in table.values if name not in string_cols]
    summable_cols = [
        name
        for name in non_string_cols
        if table.columns[name] not in ("date", "timestamp")
    ]

    def is_changed(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        unequal = ~before.eqNullSafe(after)
        if table.columns.get(name) == "double":
            unequal = coalesce(F.abs(after - before) > TOLERANCE, unequal)
        return isnotnull("old") & isnotnull("new") & unequal

    def count_changes(name: str) -> Column:
        return count_if(is_changed(name)).alias(f"changed_{name}")

    def compute_subtotal(side: str, name: str) -> Column:
        value = col(side)[name]
        widened = (
            value
            if table.columns[name] == "double"
            else widen_to_decimal(value.cast("bigint"))
        )
        return F.sum(widened).alias(f"{side}_{name}")

    def compute_total(side: str, name: str) -> Column:
        return (
            null_to_zero(F.sum(f"{side}_{name}"))
            if name in summable_cols
            else lit(None)
        )

    # xxhash64 skips nulls, so hash each column's null flag as well.
    digest = (
        xxhash64(*string_cols, *map(isnull, string_cols)) if string_cols else lit(0)
    )
    joined = _align_versions(
        (old, new), table.key, [*non_string_cols, digest.alias("_texts")]
    )
    diff_stats = joined.groupBy(
        when(is_changed("_texts"), struct(*table.key)).alias("reworded")
    ).agg(
        count_if(isnull("old")).alias("added"),
        count_if(isnull("new")).alias("removed"),
        *map(count_changes, non_string_cols),
        *(compute_subtotal(side, name) for side in _SIDES for name in summable_cols),
    )
    diff_stats = materialize(diff_stats, "differences")
    if string_cols:
        keys = diff_stats.filter(isnotnull("reworded")).select("reworded.*")
        key_count = keys.count()
        mismatched_dfs = (
            filter_by_batch_keys(df, keys, table.key, key_count) for df in (old, new)
        )
        string_stats = _align_versions(mismatched_dfs, table.key, string_cols).agg(
            *map(count_changes, string_cols)
        )
        diff_stats = diff_stats.unionByName(string_stats, allowMissingColumns=True)

    column_summaries = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            *(
                null_to_zero(F.sum(kind)).alias(f"{kind}_rows")
                for kind in ("added", "removed")
            ),
            null_to_zero(F.sum(f"changed_{name}")).alias("changed_rows"),
            *(
                compute_total(side, name).cast("double").alias(f"{side}_total")
                for side in _SIDES
            ),
        )
        for name in table.values
    ]
    return diff_stats.agg(array(*column_summaries).alias("lines")).select(
        inline("lines")
    )


def _align_versions(
    versions: Iterable[DataFrame], key: Sequence[str], values: Sequence[Column | str]
) -> DataFrame:
    """Full outer join the versions into ``old`` and ``new`` structs, null where a key is absent."""
    old, new = (
        df.select(*key, struct(*values).alias(side))
        for side, df in zip(_SIDES, versions)
    )
    return old.join(new, list(key), "full")
