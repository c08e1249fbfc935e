"""Column expressions for ransomware flags, mega breach flags and mean severity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, lower, try_divide

# Minimum record count for a mega breach, which is also the high-impact threshold.
MEGA_BREACH_RECORDS = 1_000_000
# Case-insensitive substring that identifies a breach type as ransomware.
RANSOMWARE_KEYWORD = "ransom"
# Case-insensitive catalog values indicating that a vulnerability is used by ransomware.
TRUTHY_VALUES = ("yes", "true", "1")


def is_ransomware(breach_type: Column) -> Column:
    """Return whether the breach type contains "ransom", ignoring case; false for null."""
    return coalesce(lower(breach_type).contains(RANSOMWARE_KEYWORD), lit(False))


def is_mega_breach(records: Column, threshold: int = MEGA_BREACH_RECORDS) -> Column:
    """Return whether the record count is at least ``threshold``; false for null."""
    return coalesce(records >= threshold, lit(False))


def is_yes(answer: Column, words: Sequence[str] = TRUTHY_VALUES) -> Column:
    """Return whether the untrimmed value is in ``words``, ignoring case; false for null."""
    return coalesce(lower(answer).isin([word.lower() for word in words]), lit(False))


def score_tenths(score: Column) -> Column:
    """Convert a one-decimal severity score to integer tenths for exact summation."""
    return (score * 10).cast("bigint")


def mean_score(score: Column) -> Column:
    """Aggregate scores into an unrounded, order-independent mean; null if there are no scores."""
    return try_divide(F.sum(score_tenths(score)), count(score) * 10)
