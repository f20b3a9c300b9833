"""Assignments that depend on a row's key alone, and so survive reruns, repartitioning and new data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring

from placecast.settings import NUM_FOLDS, HOLDOUT_FRACTION, SEED

_HOLDOUT_BUCKETS = 10_000


def hash_bucket(key: str, salt: str, buckets: int) -> Column:
    """Spread keys evenly over ``buckets``; a null key counts as empty text.

    The hash is the first eight hex digits of an MD5, which any other tool can reproduce.
    """
    digest = md5(concat(lit(salt), coalesce(col(key).cast("string"), lit(""))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def is_held_out(key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED) -> Column:
    """True for about ``share`` of the keys."""
    return hash_bucket(key, f"{seed}:", _HOLDOUT_BUCKETS) < round(
        share * _HOLDOUT_BUCKETS
    )


def assign_fold(key: str, folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """The key's cross-validation fold, salted to be independent of ``is_held_out``."""
    return hash_bucket(key, f"fold:{seed}:", folds)
