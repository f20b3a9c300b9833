"""Regularised linear regression, solved from the moments of the training rows.

The weights match those of MLlib's ``LinearRegression`` with standardisation. Using ``Moments``
lets many fits share one scan, and makes the model an arithmetic expression that Spark compiles into the scan.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placecast.functions.numeric import finite_sql, quoted
from placecast.operators.moments import Moments, compute_moments
from placecast.schema import FEATURES, LABEL, PREDICTION
from placecast.settings import RIDGE_PENALTY
from placecast.sources.tables import create_local_df

INTERCEPT = "intercept"
TERMS_DDL = "term string, weight double"

_STORED_DDL = "features array<string>, weights array<double>, means array<double>, intercept double, n bigint"
_MAX_SWEEPS = 100_000
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: weights on the original feature scale, plus the training row count and feature means.

    A model fitted on no rows has no intercept and no terms, and predicts null.
    """

    features: list[str]
    weights: list[float]
    means: list[float]
    intercept: float | None
    n: int

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and the named weights as rows matching ``TERMS_DDL``."""
        return (
            [
                (INTERCEPT, self.intercept),
                *zip(self.features, self.weights, strict=True),
            ]
            if self.n
            else []
        )

    def prediction_sql(self) -> str:
        """Return a SQL expression for the unclamped prediction, which is null if any feature is not finite."""
        if not self.n:
            return "double(NULL)"
        products = (
            f"{weight!r}D * {quoted(name)}" for name, weight in self.terms()[1:]
        )
        return f"if({finite_sql(*self.features)}, {' + '.join([f'{self.intercept!r}D', *products])}, NULL)"

    def score(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the prediction to every row."""
        return df.withColumn(output, expr(self.prediction_sql()))

    def rmse(self, moments: Moments, label: str = LABEL) -> float | None:
        """Compute the RMSE from ``moments`` without rescanning the data; return None if it is undefined."""
        if not self.n or not moments.n:
            return None
        # A residual is a linear combination of the columns, so its mean and variance follow from their moments.
        columns = [*self.features, label]
        coefficients = np.array([*self.weights, -1.0])
        bias = self.intercept + coefficients @ moments.means(columns)
        effects = coefficients * moments.deviations(columns)
        scale = np.abs(effects).max() or 1.0
        variance = (effects / scale) @ moments.correlations(columns) @ (effects / scale)
        return float(np.hypot(scale * np.sqrt(max(variance, 0)), bias))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return create_local_df(spark, [astuple(self)], _STORED_DDL)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Deserialize a model from the output of ``to_table``."""
        return cls(**df.first().asDict())


@dataclass(frozen=True)
class LinearRegressor:
    """An estimator holding the hyperparameters of ``solve``; it can be fitted or tuned like an MLlib regressor."""

    penalty: float = RIDGE_PENALTY
    l1_share: float = 0.0

    def fit(
        self, df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
    ) -> LinearModel:
        """Fit in one scan of ``df``, whose features and label must be finite."""
        return solve(
            compute_moments(df, [*features, label]),
            features,
            label,
            self.penalty,
            self.l1_share,
        )


def fit_ridge(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    penalty: float = RIDGE_PENALTY,
) -> LinearModel:
    """Fit the linear baseline in one scan of ``df``, whose features and label must be finite."""
    return LinearRegressor(penalty).fit(df, features, label)


def solve(
    moments: Moments,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    penalty: float = RIDGE_PENALTY,
    l1_share: float = 0.0,
) -> LinearModel:
    """Fit a ridge model or, with a positive ``l1_share``, an elastic net.

    With b defined as a weight times its feature's population standard deviation, the model minimises::

        mean squared error + penalty * (2 * l1_share * sum(|b|) + (1 - l1_share) / sd(label) * sum(b^2))

    The intercept is not penalised. Constant features get weight 0, as do all features if the label is constant.
    """
    columns = [*features, label]
    correlations = moments.correlations(columns)
    sd = moments.deviations(columns)
    means = moments.means(columns)
    nonconstant = np.flatnonzero(sd[:-1])

    weights = np.zeros(len(features))
    if sd[-1] and nonconstant.size:
        system = correlations[np.ix_(nonconstant, nonconstant)] + penalty * (
            1 - l1_share
        ) / sd[-1] * np.eye(nonconstant.size)
        target = correlations[nonconstant, -1] * sd[-1]
        if l1_share:
            weights[nonconstant] = (
                _coordinate_descent(system, target, penalty * l1_share)
                / sd[nonconstant]
            )
        else:
            weights[nonconstant] = np.linalg.lstsq(system, target)[0] / sd[nonconstant]

    intercept = float(means[-1] - weights @ means[:-1]) if moments.n else None
    return LinearModel(
        list(features), weights.tolist(), means[:-1].tolist(), intercept, moments.n
    )


def _coordinate_descent(
    system: np.ndarray, target: np.ndarray, threshold: float
) -> np.ndarray:
    """Soft-threshold each weight in turn until convergence (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros_like(target)
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for j, row in enumerate(system):
            partial_residual = target[j] - row @ weights + row[j] * weights[j]
            weights[j] = (
                partial_residual - np.clip(partial_residual, -threshold, threshold)
            ) / row[j]
        if (
            np.abs(weights - previous_weights).max()
            <= _TOLERANCE * np.abs(target).max()
        ):
            return weights
    raise ArithmeticError(
        "The elastic net did not converge; lower l1_share or drop duplicate features"
    )
