"""Temp views that let analysts query the training rows and baseline residuals in SQL."""

from functools import reduce

from pyspark.sql import DataFrame

from placecast.models.linear_studies import holdout_residuals
from placecast.operators.cleaning import (
    select_candidate_columns,
    drop_incomplete_rows,
    filter_finite_rows,
    select_model_columns,
)
from placecast.schema import LABEL, MODEL_COLUMNS, PLAYER_ID

TRAINING_VIEW = "training_rows"
RESIDUALS_VIEW = "holdout_residuals"

_LABEL_AUDIT_SQL = f"""
SELECT :stage AS stage,
       :n_columns AS n_columns,
       count(*) AS n_rows,
       count_if({LABEL} IS NULL) AS n_null_label,
       count_if(isnan({LABEL})) AS n_nan_label
FROM IDENTIFIER(:view)
"""


def register_views(matches_df: DataFrame) -> None:
    """Fit the baseline on match rows, and create or replace two temp views.

    ``TRAINING_VIEW`` has the features and label of the complete rows. ``RESIDUALS_VIEW`` has the same columns
    for the held-out players, plus the player ID, prediction, ``residual`` and ``rmse_multiple``.
    """
    drop_incomplete_rows(select_model_columns(matches_df)).createOrReplaceTempView(
        TRAINING_VIEW
    )
    valid_df = filter_finite_rows(matches_df).select(PLAYER_ID, *MODEL_COLUMNS)
    holdout_residuals(valid_df).createOrReplaceTempView(RESIDUALS_VIEW)


def audit_labels(matches_df: DataFrame, view: str = TRAINING_VIEW) -> DataFrame:
    """Count null and NaN labels before and after cleaning, leaving the cleaned rows registered as ``view``.

    Spark resolves a view when the query is issued, so replacing the view does not affect the earlier counts.
    """
    spark = matches_df.sparkSession
    stages = {
        "pruned": select_candidate_columns(matches_df),
        "cleaned": drop_incomplete_rows(select_model_columns(matches_df)),
    }
    audit_dfs = []
    for stage, stage_df in stages.items():
        spark.catalog.dropTempView(view)
        stage_df.createTempView(view)
        n_columns = len(spark.table(view).columns)
        audit_dfs.append(
            spark.sql(
                _LABEL_AUDIT_SQL,
                args={"stage": stage, "n_columns": n_columns, "view": view},
            )
        )
    return reduce(DataFrame.union, audit_dfs)
