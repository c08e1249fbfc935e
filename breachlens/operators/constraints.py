"""Validation of unique key and not-null constraints."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from breachlens.functions.numbers import null_to_zero
from breachlens.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate a table's unique key or not-null constraints.

    Attributes:
        violations: The violation count for each failed rule.
    """

    def __init__(self, table: Table, violations: dict[str, int]):
        self.violations = violations
        details = ", ".join(f"{rule}: {count}" for rule, count in violations.items())
        super().__init__(f"Refused to write {table.name} ({details})")


def count_violations(
    df: DataFrame, key: Sequence[str] = (), required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``violations`` and ``passed``, in a single pass.

    ``null_<column>`` counts rows where the column is null. ``duplicate_key`` counts the key values
    that occur more than once, excluding those with a null in any key column.
    """
    counts = _aggregate_violations(
        df, key, {name: isnull(name) for name in required_cols}
    ).drop("row_count")
    rules = counts.unpivot([], counts.columns, "rule_name", "violations")
    return rules.withColumn("passed", col("violations") == 0)


def enforce_constraints(df: DataFrame, table: Table) -> int:
    """Return the row count, or raise ``ConstraintError`` if a table constraint is violated."""
    null_checks = {name: isnull(name) for name in table.never_null}
    counts = _aggregate_violations(df, table.key, null_checks).first().asDict()
    row_count = counts.pop("row_count")
    if violations := {rule: count for rule, count in counts.items() if count > 0}:
        raise ConstraintError(table, violations)
    return row_count


def _aggregate_violations(
    df: DataFrame, key: Sequence[str], null_checks: Mapping[str, Column]
) -> DataFrame:
    null_counts = {
        f"null_{name}": count_if(is_null) for name, is_null in null_checks.items()
    }
    counts = {"row_count": F.count("*"), **null_counts}
    grouped = df.groupBy(*key).agg(
        *(count.alias(rule) for rule, count in counts.items())
    )
    if not key:
        return grouped
    key_not_null = functools.reduce(operator.and_, map(isnotnull, key))
    return grouped.agg(
        *(null_to_zero(F.sum(rule)).alias(rule) for rule in counts),
        count_if(key_not_null & (col("row_count") > 1)).alias("duplicate_key"),
    )
