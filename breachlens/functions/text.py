"""Normalization of free text and organization names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

UNKNOWN = "unknown"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def null_to_unknown(text: Column) -> Column:
    """Replace null with ``unknown``."""
    return coalesce(text, lit(UNKNOWN))


def has_text(text: Column) -> Column:
    """Return whether the text contains anything other than Unicode whitespace; false for null."""
    return coalesce(text.rlike(r"\P{IsWhite_Space}"), lit(False))


def slug(name: Column) -> Column:
    """Lowercase a name and join its words with ``-`` to normalize case and whitespace."""
    # Fast path: most names are single-spaced ASCII, and checking is cheaper than a regex replace.
    is_normalized = name.rlike(r"^[ -~]*+\z") & ~name.contains("  ")
    normalized = when(is_normalized, name).otherwise(
        regexp_replace(name, r"\p{IsWhite_Space}+", " ")
    )
    return lower(replace(trim(normalized), lit(" "), lit("-")))


def letters_and_digits(name: Column) -> Column:
    """Lowercase a name and remove everything except Unicode letters and digits."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")
