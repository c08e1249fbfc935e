"""Random forest challenger that captures feature interactions the linear model cannot.

Trees split on ordered values, so each feature is encoded as its log-odds contribution in the linear
model. This orders categories by risk and places unseen ones in the middle. The total log odds is
also a feature, so the trees can use their depth to learn what the linear model misses.

The trees regress on the 0/1 label, so each leaf predicts its high-impact rate. Classification trees
are unsuitable because MLlib merges leaves with the same majority class, which is nearly all of them
when the positive class is rare.
"""

import dataclasses
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from breachlens.filesystem import generate_unique_name
from breachlens.model.examples import count_classes
from breachlens.model.linear import LinearModel
from breachlens.model.registry import load_model_metadata, save_model_metadata
from breachlens.operators.splitting import SEED

TREES = 30
MAX_DEPTH = 6
# Minimum fraction of training rows per leaf, to avoid fitting noise.
MIN_LEAF_SHARE = 0.005

_MODEL_TYPE = "random forest"


@dataclass(frozen=True)
class Challenger:
    """A random forest and the baseline linear model that encodes its features."""

    baseline: LinearModel
    forest: RandomForestRegressionModel

    @classmethod
    def fit(
        cls, cells: DataFrame, baseline: LinearModel, seed: int = SEED
    ) -> "Challenger":
        """Train the forest on the same cells as the baseline."""
        regressor = RandomForestRegressor(
            weightCol="row_count",
            numTrees=TREES,
            maxDepth=MAX_DEPTH,
            minWeightFractionPerNode=MIN_LEAF_SHARE,
            # Sampling cells is not equivalent to sampling rows; rely on feature subsampling instead.
            bootstrap=False,
            seed=seed,
        )
        # Reproducibility requires deterministic partitioning and row order as well as the seed.
        key_cols = [*baseline.encoding.features.names, "label"]
        num_partitions = count_classes(cells).solver_tasks
        sorted_cells = cells.repartition(
            num_partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
        return cls(baseline, regressor.fit(_assemble_features(sorted_cells, baseline)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``p_baseline`` and ``p_challenger`` probability columns."""
        return self.forest.transform(_assemble_features(df, self.baseline)).select(
            *df.columns,
            self.baseline.probability().alias("p_baseline"),
            col("prediction").alias("p_challenger"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the challenger as the latest version under ``path``."""
        forest_dir = generate_unique_name("forest")
        self.forest.save(f"{path}/{forest_dir}")
        metadata = {"baseline": dataclasses.asdict(self.baseline), "forest": forest_dir}
        save_model_metadata(spark, path, _MODEL_TYPE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Challenger":
        """Load the latest version under ``path``, or raise ``FileNotFoundError``."""
        metadata = load_model_metadata(spark, path, _MODEL_TYPE)
        forest = RandomForestRegressionModel.load(f"{path}/{metadata['forest']}")
        return cls(LinearModel.from_dict(metadata["baseline"]), forest)


def _assemble_features(df: DataFrame, baseline: LinearModel) -> DataFrame:
    contributions = map(baseline.contribution, baseline.encoding.features.names)
    return df.withColumn(
        "features", array_to_vector(array(baseline.log_odds(), *contributions))
    )
