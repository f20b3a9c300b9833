"""Model promotion: retrain the linear model on corrected data and promote it only if RMSE improves."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placecast.models.comparison import leaderboard
from placecast.models.linear import fit_ridge
from placecast.models.store import load_model, save_model
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.splitting import split_by_key
from placecast.operators.upserts import get_latest_per_key, upsert_by_key
from placecast.schema import MODEL_COLUMNS, PLAYER_MATCH_KEY, RECENCY_COLUMNS
from placecast.sources.scratch import materialize
from placecast.sources.tables import create_local_df, write_table

# Smaller RMSE improvements are floating-point noise and do not justify replacing the active model.
_MIN_GAIN = 1e-9
_COMPARISON_DDL = (
    "version int, n_train bigint, n_test bigint, rmse double, in_service boolean"
)

log = logging.getLogger(__name__)


def retrain_and_promote(
    matches_df: DataFrame, corrections_df: DataFrame, registry_dir: str
) -> DataFrame:
    """Fit version 1 on the original matches and version 2 on the corrected matches; return their comparison.

    Both models are saved under ``registry_dir``, reloaded, and evaluated on the held-out players of the corrected
    data. The ``comparison`` table marks the active version; the other can still be loaded. A rerun overwrites
    both models and the table.
    """
    spark = matches_df.sparkSession
    original_df = matches_df.select(*PLAYER_MATCH_KEY, *MODEL_COLUMNS)
    updates_df = materialize(
        get_latest_per_key(
            corrections_df.select(*original_df.columns, *RECENCY_COLUMNS),
            PLAYER_MATCH_KEY,
            RECENCY_COLUMNS,
        )
    )
    corrected_split = split_by_key(
        filter_finite_rows(upsert_by_key(original_df, updates_df, PLAYER_MATCH_KEY))
    )

    models = {}
    for version, train_df in enumerate(
        [split_by_key(filter_finite_rows(original_df)).train, corrected_split.train],
        start=1,
    ):
        save_model(spark, fit_ridge(train_df), get_version_dir(registry_dir, version))
        models[f"version_{version}"] = load_model(
            spark, get_version_dir(registry_dir, version)
        )
    champion, challenger = sorted(leaderboard(models, corrected_split.test).collect())

    should_promote = (
        None not in (champion.rmse, challenger.rmse)
        and champion.rmse - challenger.rmse > _MIN_GAIN
    )
    log.info(
        "Version %d of the models in %s is in service", 1 + should_promote, registry_dir
    )
    comparison_rows = [
        (
            version,
            models[row.model].n,
            row.n_test,
            row.rmse,
            version == 1 + should_promote,
        )
        for version, row in enumerate([champion, challenger], start=1)
    ]
    return write_table(
        create_local_df(spark, comparison_rows, _COMPARISON_DDL).coalesce(1),
        registry_dir,
        "comparison",
    )


def get_version_dir(registry_dir: str, version: int) -> str:
    """Return the directory of a model version, for use as ``model_dir`` in the scoring jobs."""
    return f"{registry_dir}/versions/{version}"


def get_active_model_dir(spark: SparkSession, registry_dir: str) -> str:
    """Return the directory of the active model version."""
    comparison_df = spark.read.parquet(f"{registry_dir}/comparison")
    return get_version_dir(
        registry_dir, comparison_df.filter("in_service").first().version
    )
