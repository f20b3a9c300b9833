"""Preconfigured tree regressors, and a wrapper that pairs a fitted MLlib regressor with its feature names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from placecast import settings
from placecast.functions.numeric import is_finite, quoted
from placecast.schema import FEATURES, PREDICTION

# MLlib's default column names, so any regressor works without extra configuration.
VECTOR_COLUMN = "features"
TARGET_COLUMN = "label"

# Prevents splits on floating-point rounding noise.
_MIN_GAIN = 1e-12


def tree(
    max_depth: int = max(settings.TREE_DEPTHS),
    max_bins: int = settings.MAX_BINS,
    min_leaf_rows: int = 1,
) -> Estimator:
    """Create a decision tree regressor whose splits minimise squared error and whose leaves predict the mean label."""
    return DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf_rows,
        minInfoGain=_MIN_GAIN,
        seed=settings.SEED,
    )


def forest(
    max_bins: int = settings.MAX_BINS,
    trees: int = settings.FOREST_TREES,
    max_depth: int = settings.FOREST_DEPTH,
) -> Estimator:
    """Create a random forest with a bootstrap sample per tree and a random third of the features per split."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="onethird",
        minInfoGain=_MIN_GAIN,
        seed=settings.SEED,
        # Avoids traversing every tree from the root for each row at each level.
        cacheNodeIds=True,
    )


def boosted_trees(
    max_depth: int = max(settings.BOOSTED_DEPTHS),
    trees: int = settings.BOOSTED_TREES,
    max_bins: int = settings.MAX_BINS,
) -> Estimator:
    """Create a gradient-boosted ensemble of shallow trees, each fitted to the residuals of the previous ones."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=settings.LEARNING_RATE,
        lossType="squared",
        seed=settings.SEED,
    )


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``VECTOR_COLUMN``, a dense vector of the ``features`` columns in order, with nulls replaced by NaN.

    ``VectorAssembler`` would make most of these vectors sparse, and sparse vectors are slow for trees to index.
    """
    feature_sql = ", ".join(
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in features
    )
    return df.withColumn(VECTOR_COLUMN, array_to_vector(expr(f"array({feature_sql})")))


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib regressor with its feature names.

    ``regressor`` is None if the training set was empty, in which case the model predicts null.
    """

    features: Sequence[str]
    regressor: Model | None

    def predict(self, assembled_df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the prediction column to rows that already have a finite ``VECTOR_COLUMN``."""
        if self.regressor is None:
            return assembled_df.withColumn(output, lit(None).cast("double"))
        return self.regressor.transform(
            assembled_df, {self.regressor.predictionCol: output}
        )

    def score(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Assemble the features and add the prediction column, which is null where any feature is not finite."""
        scored_df = self.predict(assemble_features(df, self.features), output).drop(
            VECTOR_COLUMN
        )
        return scored_df.withColumn(
            output, when(is_finite(*self.features), col(output))
        )
