"""End-to-end pipeline: train on labelled CSV files, compare the models and write predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placecast.concurrency import run_concurrently
from placecast.models.comparison import leaderboard
from placecast.models.linear import fit_ridge
from placecast.models.store import save_model
from placecast.models.tree_nodes import build_rules_table
from placecast.models.tuning import FOREST_SEARCH, TREE_SEARCH, tune
from placecast.operators.cleaning import (
    with_pushdown_barrier,
    filter_finite_rows,
    select_model_columns,
    require_labels,
)
from placecast.operators.evaluation import format_metrics
from placecast.operators.splitting import random_assignments, split_from_assignments
from placecast.plans.batch_scoring import predict_files, read_for_scoring
from placecast.plans.training_files import write_baseline_report
from placecast.schema import FEATURES, PLAYER_ID, PREDICTION
from placecast.sources.csv_files import SOURCE_FILE, read_with_schema
from placecast.sources.tables import write_table

DEPLOYABLE_MODELS = ("linear", "tree", "forest", "best")

log = logging.getLogger(__name__)


def train_and_score(
    spark: SparkSession,
    training_dir: str,
    scoring_dir: str,
    output_dir: str,
    deploy: str = "tree",
    training_sep: str = ",",
    training_header: bool = True,
    scoring_sep: str = ",",
    scoring_header: bool = True,
) -> DataFrame:
    """Train and compare a linear model, a tuned tree and a tuned forest, then score a second set of files.

    ``deploy`` selects the model used for scoring; 'best' picks the lowest holdout RMSE. The training and scoring
    files have separate delimiter and header options. A rerun overwrites these outputs under ``output_dir``:

    - ``predictions``: player ID and prediction for every data line of the scoring files; also returned.
    - ``model``: the deployed model, for later runs of the scoring jobs.
    - ``leaderboard``: each model's RMSE and r2 on a random 15% of the rows, held out from training.
    - ``linear_equation``, ``linear_error_bands``, ``tree_rules``, ``forest_rules``: model explanation reports.
    """
    if deploy not in DEPLOYABLE_MODELS:
        raise ValueError(f"deploy must be one of {DEPLOYABLE_MODELS}, not {deploy!r}")

    raw_df = read_with_schema(
        spark.read, training_dir, sep=training_sep, header=training_header
    )
    assigned_df = random_assignments(
        filter_finite_rows(with_pushdown_barrier(select_model_columns(raw_df)))
    )
    require_labels(assigned_df)
    train_df, test_df = split_from_assignments(assigned_df)
    # Tree training leaves cores idle between levels, so run the shorter steps concurrently with it.
    preparation_tasks = [
        lambda: tune([TREE_SEARCH, FOREST_SEARCH], train_df),
        lambda: fit_ridge(train_df),
        lambda: read_for_scoring(
            spark, scoring_dir, FEATURES, scoring_sep, scoring_header
        ),
    ]
    (tuned_models, _), linear_model, scoring_df = run_concurrently(
        spark, preparation_tasks
    )
    models = {"linear": linear_model, **tuned_models}
    report_tasks = [
        lambda: write_table(
            leaderboard(models, test_df), output_dir, "leaderboard"
        ).collect(),
        lambda: write_baseline_report(models["linear"], test_df, output_dir),
        lambda: write_table(
            build_rules_table(spark, models["tree"]), output_dir, "tree_rules"
        ),
        lambda: write_table(
            build_rules_table(spark, models["forest"]), output_dir, "forest_rules"
        ),
    ]
    ranking = sorted(run_concurrently(spark, report_tasks)[0], key=lambda row: row.rank)

    for row in ranking:
        log.info("%s: %s", row.model, format_metrics(row.n_test, row.rmse, row.r2))
    deployed_model = models[ranking[0].model if deploy == "best" else deploy]
    save_model(spark, deployed_model, output_dir)
    return write_table(
        deployed_model.score(scoring_df).select(PLAYER_ID, PREDICTION),
        output_dir,
        "predictions",
    )


def fit_baseline_and_score(
    spark: SparkSession,
    training_dir: str,
    scoring_dir: str,
    output_dir: str,
    training_sep: str = ",",
    training_header: bool = True,
    scoring_sep: str = ",",
    scoring_header: bool = True,
) -> DataFrame:
    """Fit only the linear model on all valid rows of the labelled files, then score a second set of files.

    Each set has its own delimiter and header options. Overwrites ``predictions`` under ``output_dir`` with the
    player ID and prediction for every data line, plus ``n_train``, the number of training rows.
    """
    model = fit_ridge(
        filter_finite_rows(
            read_with_schema(
                spark.read, training_dir, sep=training_sep, header=training_header
            )
        )
    )
    predictions_df = predict_files(
        spark, model, scoring_dir, scoring_sep, scoring_header
    ).drop(SOURCE_FILE)
    return write_table(
        predictions_df.withColumn("n_train", lit(model.n).cast("bigint")),
        output_dir,
        "predictions",
    )
