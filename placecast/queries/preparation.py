"""Queries for preparing training data: feature vectors, train/test splits and cross-validation folds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from placecast.functions.numeric import to_double_array
from placecast.models.linear_studies import split_comparison
from placecast.operators import splitting
from placecast.operators.cleaning import drop_incomplete_rows
from placecast.queries.inputs import match_stats, read_valid_stats
from placecast.schema import FEATURES, LABEL, MATCH_ID, MODEL_COLUMNS, PLAYER_ID

log = logging.getLogger(__name__)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player id, ordered feature array and label for each complete row."""
    complete_df = drop_incomplete_rows(match_stats(spark, data_dir))
    return complete_df.select(
        PLAYER_ID, to_double_array(FEATURES).alias("features"), LABEL
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the complete rows into training (85%) and test (15%) sets."""
    complete_df = drop_incomplete_rows(match_stats(spark, data_dir)).select(
        PLAYER_ID, *MODEL_COLUMNS
    )
    assigned_df = splitting.random_assignments(complete_df)
    with splitting.cached_split(assigned_df) as split:
        log.info(
            "Split into %d training and %d test rows",
            split.train.count(),
            split.test.count(),
        )
    split_col = when(col(splitting.FOLD).isNull(), "test").otherwise("train")
    return assigned_df.withColumn("split", split_col).drop(splitting.FOLD)


def keyed_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid rows to the test set or a fold by player id hash, which is stable across reruns and new data."""
    return splitting.assign_splits_by_key(
        read_valid_stats(spark, data_dir).select(PLAYER_ID, MATCH_ID)
    )


def match_split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare splitting by player, which leaks labels through teammates, with splitting by match."""
    return split_comparison(
        read_valid_stats(spark, data_dir), keys=[PLAYER_ID, MATCH_ID]
    )
