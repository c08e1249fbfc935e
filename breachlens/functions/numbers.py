"""Lenient numeric parsing, and null-safe and overflow-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    lit,
    regexp_replace,
    rpad,
    sign,
    try_divide,
    when,
)

_SHORT_INTEGER = r"^ *[+-]?\d{1,18} *\z"
_DECIMAL_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Matches everything in a decimal number except its significant digits.
_NON_SIGNIFICANT_CHARS = r"^[^1-9]+|[eE].*|[. ]"


def lenient_count(text: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero. Return null if invalid or out of range."""
    approx = text.try_cast("double")
    # Doubles lose precision on large counts. Decimals preserve it but round a long 0.999... up to 1.
    # Detect that rounding by checking whether the integer part is a prefix of the input digits.
    integer_part = floor(F.abs(text.try_cast("decimal(38,18)")))
    digits = rpad(regexp_replace(text, _NON_SIGNIFICANT_CHARS, ""), 20, "0")
    was_rounded_up = ~digits.startswith(integer_part.cast("string"))
    magnitude = greatest(integer_part - was_rounded_up.cast("int"), lit(0))
    return (
        when(text.rlike(_SHORT_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        .when(F.abs(approx) < 0.5, 0)
        .when(
            F.abs(approx) < 1e19,
            (magnitude * sign(approx).cast("int")).try_cast("bigint"),
        )
    )


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return null_to_zero(try_divide(numerator, denominator))


def widen_to_decimal(count: Column) -> Column:
    """Cast a 64-bit count to decimal to avoid overflow in sums and products."""
    return count.cast("decimal(20,0)")
