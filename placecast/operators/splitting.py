"""Train/test splitting and cross-validation fold assignment."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, rand, when

from placecast.functions.hashing import assign_fold, is_held_out
from placecast.schema import PLAYER_ID
from placecast.settings import NUM_FOLDS, HOLDOUT_FRACTION, SEED
from placecast.sources.scratch import materialize

FOLD = "fold"


class Split(NamedTuple):
    """Disjoint train and test sets. ``train`` has an additional ``FOLD`` column."""

    train: DataFrame
    test: DataFrame


def split_by_key(
    df: DataFrame,
    key: str = PLAYER_ID,
    holdout_fraction: float = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> Split:
    """Split by a hash of ``key``. Rows with the same key stay together, and nothing is shuffled or materialized."""
    holdout_condition = is_held_out(key, holdout_fraction, seed)
    return Split(
        df.filter(~holdout_condition).withColumn(
            FOLD, assign_fold(key, num_folds, seed)
        ),
        df.filter(holdout_condition),
    )


def assign_splits_by_key(
    df: DataFrame,
    key: str = PLAYER_ID,
    holdout_fraction: float = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``split_by_key`` assignment as columns: ``split`` and, for training rows, ``fold``."""
    split_df = df.withColumn(
        "split",
        when(is_held_out(key, holdout_fraction, seed), "test").otherwise("train"),
    )
    return split_df.withColumn(
        FOLD, when(col("split") == "train", assign_fold(key, num_folds, seed))
    )


def random_assignments(
    df: DataFrame,
    holdout_fraction: float = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a seeded random ``FOLD``, which is null for holdout rows.

    The result is materialized. If it were only cached, recomputation after executor loss could move rows between
    the train and test sets.
    """
    fold = when(
        rand(seed) >= holdout_fraction, floor(rand(~seed) * num_folds).cast("int")
    )
    return materialize(df.withColumn(FOLD, fold))


def split_from_assignments(assigned: DataFrame) -> Split:
    """The two parts of ``random_assignments``."""
    return Split(
        assigned.filter(col(FOLD).isNotNull()),
        assigned.filter(col(FOLD).isNull()).drop(FOLD),
    )


@contextmanager
def cached_split(assigned: DataFrame) -> Iterator[Split]:
    """The two parts of ``random_assignments``, cached until the block ends and the same afterwards."""
    assigned.cache()
    try:
        yield split_from_assignments(assigned)
    finally:
        assigned.unpersist()
