"""Model comparison on a shared holdout set."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from placecast.models.store import AnyModel
from placecast.operators.evaluation import compute_metrics, compute_error_bands
from placecast.schema import LABEL, PREDICTION
from placecast.sources.scratch import materialize
from placecast.sources.tables import create_local_df

_EMPTY_METRICS = Row(n=0, rmse=None, r2=None)


def with_predictions(models: Mapping[str, AnyModel], test_df: DataFrame) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        test_df = model.score(test_df, output=name)
    return test_df


def predictions_by_model(
    models: Mapping[str, AnyModel], test_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and a prediction per test row and ``model``, using one scan for all models."""
    return with_predictions(models, test_df).unpivot(
        list(keep), list(models), "model", PREDICTION
    )


def _metrics_by_model(
    models: Mapping[str, AnyModel], scored_df: DataFrame, label: str
) -> dict[str, Row]:
    metrics = {
        row.model: row for row in compute_metrics(scored_df, ["model"], label).collect()
    }
    return {name: metrics.get(name, _EMPTY_METRICS) for name in models}


def leaderboard(
    models: Mapping[str, AnyModel], test_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Return each model's metrics on ``test_df``, ranked by RMSE with ties broken by input order.

    Selecting a model on these rows makes its metrics a slightly optimistic estimate of performance on new data.
    """
    metrics = _metrics_by_model(
        models, predictions_by_model(models, test_df, [label]), label
    )
    ranked = sorted(
        metrics.items(),
        key=lambda item: math.inf if item[1].rmse is None else item[1].rmse,
    )
    rows = (
        (name, row.n, row.rmse, row.r2, rank)
        for rank, (name, row) in enumerate(ranked, start=1)
    )
    ddl = "model string, n_test bigint, rmse double, r2 double, rank int"
    return create_local_df(test_df.sparkSession, rows, ddl)


def error_bands_by_model(
    models: Mapping[str, AnyModel], test_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Apply ``evaluation.compute_error_bands`` to each model, in units of that model's own RMSE."""
    scored_df = materialize(predictions_by_model(models, test_df, [label]))
    reports = []
    for name, metrics in _metrics_by_model(models, scored_df, label).items():
        bands_df = compute_error_bands(
            scored_df.filter(col("model") == name), metrics, label
        )
        reports.append(bands_df.select(lit(name).alias("model"), "*"))
    return reduce(DataFrame.union, reports)
