"""Run the ``placecast.plans`` batch jobs on a data directory. Most write their output to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from placecast.models.linear import fit_ridge
from placecast.models.regressors import forest, tree
from placecast.models.store import AnyModel, save_model
from placecast.models.training import fit_regressor
from placecast.models.tree_reports import score_with_dispersion
from placecast.models.tuning import FOREST_SEARCH, TREE_SEARCH
from placecast.operators.filling import compute_exact_medians
from placecast.operators.splitting import split_by_key
from placecast.plans import promotion
from placecast.plans.batch_scoring import (
    score_files,
    score_with_imputation,
    score_table,
)
from placecast.plans.resumable_scoring import ResumableScoring
from placecast.plans.resumable_search import resume_searches
from placecast.plans.train_and_score import train_and_score
from placecast.queries.inputs import (
    restore_csv_folder,
    get_persistent_folder,
    match_stats,
    scoring_stats,
    read_valid_stats,
)
from placecast.schema import FEATURES, IDENTIFIERS, PREDICTION
from placecast.sources.csv_files import SOURCE_FILE, take_first_files
from placecast.sources.line_archive import file_id_of
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import read_table


def _save_to_scratch(spark: SparkSession, model: AnyModel) -> str:
    model_dir = create_scratch_folder(spark)
    save_model(spark, model, model_dir)
    return model_dir


def train_and_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare three models on the training files, then apply the tuned tree to the scoring files."""
    training_dir = restore_csv_folder(spark, data_dir, "match_lines")
    scoring_dir = restore_csv_folder(spark, data_dir, "scoring_lines")
    return train_and_score(
        spark, training_dir, scoring_dir, create_scratch_folder(spark)
    )


def score_files_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the linear model, then load it in a separate step to score the scoring files."""
    model_dir = _save_to_scratch(spark, fit_ridge(read_valid_stats(spark, data_dir)))
    return score_files(
        spark,
        model_dir,
        restore_csv_folder(spark, data_dir, "scoring_lines"),
        create_scratch_folder(spark),
    )


def tree_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deep decision tree, then load it in a separate step to score the unlabelled table."""
    model_dir = _save_to_scratch(
        spark, fit_regressor(tree(), read_valid_stats(spark, data_dir))
    )
    return score_table(
        scoring_stats(spark, data_dir), model_dir, create_scratch_folder(spark)
    )


def forest_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled table with the random forest, including each prediction's dispersion across trees."""
    model = fit_regressor(forest(), read_valid_stats(spark, data_dir))
    return score_with_dispersion(
        model, scoring_stats(spark, data_dir), keep=IDENTIFIERS
    )


def resume_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of file scoring and summarise the stored predictions per file.

    The first run completes half of the files. It stops at the worst-case failure point, with the
    next file's predictions written but not yet committed.
    """
    model_dir = _save_to_scratch(spark, fit_ridge(read_valid_stats(spark, data_dir)))
    job_dirs = (
        model_dir,
        restore_csv_folder(spark, data_dir, "scoring_lines"),
        create_scratch_folder(spark),
    )

    interrupted_job = ResumableScoring(spark, *job_dirs)
    interrupted_job.run(max_files=interrupted_job.pending_files().count() // 2)
    if uncommitted_files := take_first_files(interrupted_job.pending_files(), 1):
        interrupted_job.write_wave(uncommitted_files)

    resumed_job = ResumableScoring(spark, *job_dirs)
    resumed_job.run()
    return (
        resumed_job.predictions()
        .groupBy(file_id_of(SOURCE_FILE).alias("file_id"))
        .agg(
            count("*").alias("n_rows"),
            count(PREDICTION).alias("n_scored"),
            avg(PREDICTION).alias("mean_prediction"),
        )
    )


def resume_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the tree and forest hyperparameter searches: stop after three fits, then resume."""
    train_df = split_by_key(read_valid_stats(spark, data_dir)).train
    searches = [TREE_SEARCH, FOREST_SEARCH]
    state_dir = create_scratch_folder(spark)
    resume_searches(searches, train_df, state_dir, max_fits=3)
    results_df = resume_searches(searches, train_df, state_dir)
    return results_df.selectExpr(
        "model",
        "int(setting) AS setting",
        "fold",
        "n_validation",
        "score AS rmse",
        "run",
    )


def score_with_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every player, imputing missing features with training medians and listing which were imputed."""
    valid_df = read_valid_stats(spark, data_dir)
    medians = compute_exact_medians(valid_df, FEATURES)
    return score_with_imputation(
        scoring_stats(spark, data_dir),
        fit_ridge(valid_df),
        medians,
        create_scratch_folder(spark),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear model on corrected data and promote it only if the holdout RMSE improves."""
    feed_df = read_table(spark, data_dir, "stats_feed")
    registry_dir = get_persistent_folder(spark, data_dir, "linear_models")
    return promotion.retrain_and_promote(
        match_stats(spark, data_dir), feed_df, registry_dir
    )
