"""Label breaches, split them into train and test sets, and aggregate them into cells."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from breachlens.functions.numbers import null_to_zero
from breachlens.model.features import MONTHLY_FEATURES, Encoding, Features
from breachlens.operators.splitting import SEED, TEST_FRACTION, stratified_split
from breachlens.scratch import materialize

# Solvers run many short iterations, so tasks must be large enough to justify scheduling overhead.
CELLS_PER_TASK = 50_000


def with_label(
    breaches: DataFrame, target_col: str = "target_high_impact"
) -> DataFrame:
    """Add ``label``: 1 where the target is true, 0 where it is false."""
    return breaches.withColumn("label", col(target_col).cast("int"))


def count_cells(examples: DataFrame, features: Features, *by: str) -> DataFrame:
    """Compute and materialize ``row_count`` grouped by features, label and the ``by`` columns."""
    counts = examples.groupBy(*features.names, "label", *by).agg(
        count("*").alias("row_count")
    )
    return materialize(counts, "cells")


class ClassCounts(NamedTuple):
    """Negative and positive row counts, and the number of cells they are aggregated into."""

    negatives: int
    positives: int
    cells: int

    @property
    def rows(self) -> int:
        """The total row count."""
        return self.negatives + self.positives

    @property
    def smaller_class(self) -> int:
        """The row count of the minority class."""
        return min(self.negatives, self.positives)

    @property
    def solver_tasks(self) -> int:
        """The number of partitions to use when training on the cells."""
        return self.cells // CELLS_PER_TASK + 1


def count_classes(cells: DataFrame) -> ClassCounts:
    """Return the row count per class and the number of cells."""
    counts = (
        null_to_zero(F.sum(when(col("label") == label, col("row_count"))))
        for label in (0, 1)
    )
    return ClassCounts(*cells.agg(*counts, count("*")).first())


def require_both_classes(cells: DataFrame, min_rows: int, operation: str) -> None:
    """Raise ``ValueError`` unless each class has at least ``min_rows`` rows."""
    counts = count_classes(cells)
    if counts.rows == 0:
        raise ValueError(
            "The training set is empty. Load breaches and build the marts first."
        )
    if counts.smaller_class < min_rows:
        raise ValueError(
            f"{operation} needs at least {min_rows} rows of each class, but there are "
            f"{counts.positives} high-impact and {counts.negatives} other breaches."
        )


class Holdout:
    """A stratified train/test split.

    Attributes:
        examples: One row per breach, with ``label`` and ``split_name``.
        seed: The random seed used for the split.
    """

    def __init__(
        self,
        training_set: DataFrame,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ):
        self.examples = stratified_split(
            with_label(training_set), "event_id", test_share, seed
        )
        self.seed = seed

    @cached_property
    def cells(self) -> DataFrame:
        """The cells of both splits."""
        return count_cells(self.examples, MONTHLY_FEATURES, "split_name")

    @cached_property
    def encoding(self) -> Encoding:
        """The encoding fitted on the training split."""
        return Encoding.learn(self.train_cells)

    @property
    def train_examples(self) -> DataFrame:
        """The breaches in the training split."""
        return self.examples.filter(col("split_name") == "train")

    @property
    def test_examples(self) -> DataFrame:
        """The breaches in the test split."""
        return self.examples.filter(col("split_name") == "test")

    @property
    def train_cells(self) -> DataFrame:
        """The cells in the training split."""
        return self.cells.filter(col("split_name") == "train")

    @property
    def test_cells(self) -> DataFrame:
        """The cells in the test split."""
        return self.cells.filter(col("split_name") == "test")
