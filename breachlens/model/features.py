"""Feature definitions, with imputation and encoding fitted on the training data."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from breachlens.functions.numbers import null_to_zero


@dataclass(frozen=True)
class Features:
    """The input columns of a model."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """All column names, in feature vector order."""
        return self.categorical + self.numeric


BREACH_CATEGORIES = ("industry", "breach_type", "ransomware_flag")
MONTHLY_FEATURES = Features(
    BREACH_CATEGORIES, ("kev_added_30d", "kev_added_90d", "avg_cvss_recent")
)
POINT_IN_TIME_FEATURES = Features(
    BREACH_CATEGORIES, ("kev_prior_30d", "kev_prior_90d", "avg_cvss_prior_30d")
)


def compute_fill_values(
    cells: DataFrame, features: Features = MONTHLY_FEATURES
) -> DataFrame:
    """Compute the fill value and null count of each feature.

    Categorical features use the mode, breaking ties by the smallest value. Numeric features use
    the exact median, or 0 if there are no non-null values.
    """
    return _profile_features(cells, features).select(
        "feature", "fill_text", "fill_number", "null_rows"
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted imputation and one-hot encoding that convert a breach into a feature vector.

    The vector has one slot per category seen in training, followed by the unscaled numeric
    features. An unseen category leaves all of its feature's slots at 0.

    Attributes:
        categories: Row counts by category for each categorical feature, in code point order.
        fill_text: The fill value of each categorical feature.
        fill_number: The fill value of each numeric feature.
    """

    categories: dict[str, dict[str, int]]
    fill_text: dict[str, str | None]
    fill_number: dict[str, float]

    @classmethod
    def learn(
        cls, cells: DataFrame, features: Features = MONTHLY_FEATURES
    ) -> "Encoding":
        """Fit the encoding on training cells."""
        profiles = {
            row.feature: row for row in _profile_features(cells, features).collect()
        }
        return cls(
            {
                name: dict(sorted(profiles[name].categories))
                for name in features.categorical
            },
            {name: profiles[name].fill_text for name in features.categorical},
            {name: profiles[name].fill_number for name in features.numeric},
        )

    @property
    def features(self) -> Features:
        """The encoded columns."""
        return Features(tuple(self.categories), tuple(self.fill_number))

    @property
    def terms(self) -> list[tuple[str, str]]:
        """The ``(feature, category)`` pair of each slot. Numeric features have an empty category."""
        indicators = [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]
        return indicators + [(name, "") for name in self.fill_number]

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(self.terms)

    def without(self, *excluded: str) -> "Encoding":
        """Return a copy of the encoding without the given features."""
        fields = (self.categories, self.fill_text, self.fill_number)
        return Encoding(
            *({k: v for k, v in field.items() if k not in excluded} for field in fields)
        )

    def filled(self, feature: str) -> Column:
        """Return the feature with nulls imputed, as a string if categorical or double if numeric."""
        if feature in self.fill_number:
            return coalesce(col(feature).cast("double"), lit(self.fill_number[feature]))
        return coalesce(col(feature).cast("string"), lit(self.fill_text[feature]))

    def translated(
        self, feature: str, value_by_category: Mapping[str, float]
    ) -> Column:
        """Map a categorical feature to numeric values, with null for unseen categories."""
        lookup_map = from_json(
            lit(json.dumps(value_by_category)), "map<string, double>"
        )
        return try_element_at(lookup_map, self.filled(feature))

    def slot(self, feature: str) -> Column:
        """Return a categorical feature's active one-hot slot, or null for an unseen category."""
        slots = {
            value: slot
            for slot, (name, value) in enumerate(self.terms)
            if name == feature
        }
        return self.translated(feature, slots).cast("int")

    def sparse_terms(self) -> list[tuple[Column, Column]]:
        """Return a ``(slot, value)`` pair per feature. Unseen categories have the value 0."""
        slots = map(self.slot, self.categories)
        indicators = [
            (null_to_zero(slot), slot.isNotNull().cast("double")) for slot in slots
        ]
        numeric_slots = enumerate(
            self.fill_number, start=self.size - len(self.fill_number)
        )
        return indicators + [
            (lit(slot), self.filled(name)) for slot, name in numeric_slots
        ]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the sparse MLlib vector column ``features``."""
        index_cols = [f"_{name}_index" for name in self.categories]
        ohe_cols = [f"_{name}_indicators" for name in self.categories]
        numeric_cols = {
            f"_{name}_filled": self.filled(name) for name in self.fill_number
        }
        stages = [
            VectorAssembler(inputCols=[*ohe_cols, *numeric_cols], outputCol="features")
        ]
        if index_cols:
            # Unseen categories get the last index, which dropLast encodes as all zeros.
            stages.insert(
                0,
                OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols, dropLast=True),
            )
        indexed = df.select("*", *map(self._index, self.categories, index_cols))
        prepared = indexed.withColumns(numeric_cols)
        assembled = Pipeline(stages=stages).fit(prepared).transform(prepared)
        return assembled.drop(*index_cols, *ohe_cols, *numeric_cols)

    def _index(self, feature: str, alias: str) -> Column:
        """Return the category index, with metadata that saves MLlib a pass to count categories."""
        values = self.categories[feature]
        index_col = self.translated(
            feature, {value: index for index, value in enumerate(values)}
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
        return coalesce(index_col, lit(float(len(values)))).alias(
            alias, metadata=metadata
        )


def describe_feature_vectors(examples: DataFrame, encoding: Encoding) -> DataFrame:
    """Summarize each example's feature vector: its size, active slots and numeric values."""
    return examples.select(
        "event_id",
        "split_name",
        "label",
        lit(encoding.size).alias("vector_size"),
        *(
            encoding.slot(name).alias(f"{name.removesuffix('_flag')}_slot")
            for name in encoding.categories
        ),
        *(encoding.filled(name).alias(name) for name in encoding.fill_number),
    )


def _profile_features(cells: DataFrame, features: Features) -> DataFrame:
    """Return one row per feature with its fill value, null count and category counts."""
    entries = [
        f"'{name}', string({name}), double(NULL)" for name in features.categorical
    ]
    entries += [f"'{name}', string(NULL), double({name})" for name in features.numeric]
    # A zero-count placeholder cell ensures every feature gets a row even when the input is empty.
    placeholder = cells.sparkSession.range(0, 1, numPartitions=1).toDF("row_count")
    value_counts = (
        cells.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (feature, text, number)",
            "*",
        )
        .groupBy("feature", "text", "number")
        .agg(F.sum("row_count").alias("rows"))
    )
    text = col("text")
    number = col("number")
    row_count = col("rows")
    window = Window.partitionBy("feature")
    non_null_count = F.sum(when(number.isNotNull(), row_count))
    median_offset = non_null_count.over(
        window.orderBy(number)
    ) * 2 - non_null_count.over(window)
    with_offsets = value_counts.withColumn("past_middle", median_offset)
    lower_median = F.min(when(col("past_middle") >= 0, number))
    upper_median = F.min(when(col("past_middle") > 0, number))
    is_numeric = col("feature").isin(list(features.numeric))
    return with_offsets.groupBy("feature").agg(
        min_by(text, when(text.isNotNull(), struct(-row_count, text))).alias(
            "fill_text"
        ),
        when(is_numeric, null_to_zero((lower_median + upper_median) / 2)).alias(
            "fill_number"
        ),
        F.sum(when(text.isNull() & number.isNull(), row_count)).alias("null_rows"),
        collect_list(when(text.isNotNull(), struct(text, row_count))).alias(
            "categories"
        ),
    )
