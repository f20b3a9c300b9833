"""Jobs that tune a tree model, evaluate it on held-out players and export its decision rules."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placecast.concurrency import run_concurrently
from placecast.models.regressors import FittedModel
from placecast.models.store import save_model
from placecast.models.tree_nodes import build_rules_table
from placecast.models.tree_reports import build_model_text_table
from placecast.models.tuning import (
    BOOSTED_SEARCH,
    FOREST_SEARCH,
    TREE_SEARCH,
    GridSearch,
    tune,
)
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.evaluation import compute_metrics, format_metrics
from placecast.operators.splitting import Split, split_by_key
from placecast.schema import MODEL_COLUMNS, PLAYER_ID
from placecast.sources.tables import write_table

SEARCHES = {
    search.model: search for search in (TREE_SEARCH, FOREST_SEARCH, BOOSTED_SEARCH)
}

log = logging.getLogger(__name__)


def tune_and_evaluate(search: GridSearch, split: Split, output_dir: str) -> DataFrame:
    """Tune a tree model on the training set only; return the test rows with predictions and the best parameters.

    Writes to ``output_dir`` the ``predictions``, their metrics (``accuracy``), the per-fold errors
    (``cross_validation``), the ``model`` and its ``rules``, which are extracted from the saved model files.
    """
    spark = split.train.sparkSession
    models, (cv_result,) = tune([search], split.train)
    model = models[search.model]

    def evaluate() -> DataFrame:
        param_cols = {
            name: lit(value) for name, value in search.named(cv_result.best).items()
        }
        predictions_df = write_table(
            model.score(split.test).withColumns(param_cols), output_dir, "predictions"
        )
        metrics = write_table(
            compute_metrics(predictions_df), output_dir, "accuracy"
        ).first()
        log.info(
            "%s: %s; the report is in %s",
            search.model,
            format_metrics(*metrics),
            output_dir,
        )
        return predictions_df

    def save_model_and_rules() -> None:
        save_model(spark, model, output_dir)
        write_table(
            build_rules_table(spark, model, saved_in=output_dir), output_dir, "rules"
        )

    output_tasks = [
        evaluate,
        save_model_and_rules,
        lambda: write_table(cv_result.to_table(spark), output_dir, "cross_validation"),
    ]
    return run_concurrently(spark, output_tasks)[0]


def report_tuned_model(kind: str, matches: DataFrame, report_dir: str) -> None:
    """Run ``tune_and_evaluate`` for ``SEARCHES[kind]`` on match rows, writing the report to ``report_dir``."""
    if kind not in SEARCHES:
        raise ValueError(f"kind must be one of {list(SEARCHES)}, not {kind!r}")
    tune_and_evaluate(
        SEARCHES[kind],
        split_by_key(filter_finite_rows(matches).select(PLAYER_ID, *MODEL_COLUMNS)),
        report_dir,
    )


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read a saved report's rules, adding the best ``setting`` and the model's ``n_test``, ``rmse`` and ``r2``."""
    best_params = (
        spark.read.parquet(f"{report_dir}/cross_validation")
        .filter("is_best")
        .first()[0]
    )
    metrics = spark.read.parquet(f"{report_dir}/accuracy").first()
    metric_cols = {name: lit(metrics[name]).cast("double") for name in ("rmse", "r2")}
    summary_cols = {
        "setting": lit(best_params),
        "n_test": lit(metrics.n).cast("bigint"),
        **metric_cols,
    }
    return spark.read.parquet(f"{report_dir}/rules").withColumns(summary_cols)


def write_model_texts(
    spark: SparkSession, models: Mapping[str, FittedModel], output_dir: str
) -> DataFrame:
    """Write each tree model as one file of nested if/else text under ``model_text``, and return the lines."""
    lines_df = build_model_text_table(spark, models)
    sorted_df = (
        lines_df.repartition("model")
        .sortWithinPartitions("model", "line_no")
        .drop("line_no")
    )
    sorted_df.write.mode("overwrite").partitionBy("model").text(
        f"{output_dir}/model_text"
    )
    return lines_df
