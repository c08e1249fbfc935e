"""Optimizer barrier to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown without changing the value. Use as a top-level ``select`` column.

    Catalyst inlines a column's expression into every filter it pushes below the projection.
    Filters on generator output are not pushed down, so the wrapped expression runs once per row.
    """
    return explode(array(expr))
