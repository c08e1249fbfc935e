"""Building blocks for column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    The stride doubles at each step (Hillis-Steele) to avoid quadratic time on long arrays.
    """

    def step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, step)

    return let(values, scan)
