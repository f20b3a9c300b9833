"""Experiments with linear models.

Each experiment scans the data once to aggregate moments per fold, split or group, then derives all fits and
error metrics from those moments. The columns used by an experiment must be finite.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from placecast.functions.hashing import is_held_out
from placecast.models.linear import TERMS_DDL, solve
from placecast.operators.evaluation import with_residuals
from placecast.operators.matches import count_leaked_rows
from placecast.operators.moments import Moments, moments_by
from placecast.operators.splitting import FOLD
from placecast.schema import FEATURES, LABEL, PLAYER_ID
from placecast.settings import NUM_FOLDS, RIDGE_PENALTY
from placecast.sources.tables import create_local_df


def holdout_residuals(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    key: str = PLAYER_ID,
) -> DataFrame:
    """Split by ``key``, fit the baseline on the training set, and return the holdout set with its residuals.

    Residuals are scaled by the holdout RMSE, which is computed in the same scan that fits the model.
    """
    moments_by_holdout = moments_by(df, [*features, label], is_held_out(key))
    model = solve(moments_by_holdout[False], features, label)
    return with_residuals(
        model.score(df.filter(is_held_out(key))),
        model.rmse(moments_by_holdout[True], label),
        label,
    )


def fit_ridge_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per value of the low-cardinality string column ``group_col`` and return the model terms."""
    moments_by_group = moments_by(df, [*features, label], col(group_col))
    terms = (
        (group, *term, moments.n)
        for group, moments in sorted(moments_by_group.items())
        for term in solve(moments, features, label).terms()
    )
    return create_local_df(
        df.sparkSession, terms, f"{group_col} string, {TERMS_DDL}, n bigint"
    )


def _fold_moments(df: DataFrame, columns: Sequence[str], n_folds: int) -> list[Moments]:
    moments_by_fold = moments_by(df, columns, col(FOLD))
    return [moments_by_fold[fold] for fold in range(n_folds)]


def _mean_fold_rmse(
    fold_moments: Sequence[Moments],
    features: Sequence[str],
    label: str,
    penalty: float = RIDGE_PENALTY,
) -> float | None:
    if not all(fold.n for fold in fold_moments):
        return None
    rmses = []
    for fold in fold_moments:
        train_moments = reduce(
            add, (other for other in fold_moments if other is not fold)
        )
        rmses.append(solve(train_moments, features, label, penalty).rmse(fold, label))
    return fmean(rmses)


def penalty_search(
    train_df: DataFrame,
    penalties: Sequence[float],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    n_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate each penalty over the ``FOLD`` column, breaking ties in favour of the smaller penalty."""
    fold_moments = _fold_moments(train_df, [*features, label], n_folds)
    rmses = {
        penalty: _mean_fold_rmse(fold_moments, features, label, penalty)
        for penalty in sorted(penalties)
    }
    best_penalty = min(
        (penalty for penalty in rmses if rmses[penalty] is not None),
        key=rmses.get,
        default=None,
    )
    results = (
        (penalty, rmse, penalty == best_penalty) for penalty, rmse in rmses.items()
    )
    return create_local_df(
        train_df.sparkSession,
        results,
        "penalty double, mean_rmse double, is_best boolean",
    )


def forward_selection(
    train_df: DataFrame,
    candidates: Sequence[str],
    label: str = LABEL,
    n_folds: int = NUM_FOLDS,
    min_gain: float = 0.001,
) -> DataFrame:
    """Greedily add the candidate feature that most reduces the RMSE, cross-validated over the ``FOLD`` column.

    Ties go to the earlier candidate. Selection stops when the relative RMSE improvement is at most ``min_gain``.
    """
    fold_moments = _fold_moments(train_df, [*candidates, label], n_folds)
    remaining = list(candidates) if all(fold.n for fold in fold_moments) else []
    selected: dict[str, float] = {}
    rmse_threshold = math.inf
    while remaining:
        rmses = {
            name: _mean_fold_rmse(fold_moments, [*selected, name], label)
            for name in remaining
        }
        best_feature = min(rmses, key=rmses.get)
        if rmses[best_feature] >= rmse_threshold:
            break
        remaining.remove(best_feature)
        selected[best_feature] = rmses[best_feature]
        rmse_threshold = (1 - min_gain) * rmses[best_feature]
    steps = (
        (step, *selection) for step, selection in enumerate(selected.items(), start=1)
    )
    return create_local_df(
        train_df.sparkSession, steps, "step int, feature string, mean_rmse double"
    )


def ablation(
    df: DataFrame,
    extras: Sequence[str],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    key: str = PLAYER_ID,
) -> DataFrame:
    """Compute the holdout RMSE with all ``features``, with each one dropped, and with each of ``extras`` added."""
    moments_by_holdout = moments_by(df, [*features, *extras, label], is_held_out(key))
    variants = {
        "base": features,
        **{
            f"drop_{dropped}": [name for name in features if name != dropped]
            for dropped in features
        },
        **{f"add_{extra}": [*features, extra] for extra in extras},
    }
    results = (
        (
            variant,
            len(columns),
            solve(moments_by_holdout[False], columns, label).rmse(
                moments_by_holdout[True], label
            ),
        )
        for variant, columns in variants.items()
    )
    return create_local_df(
        df.sparkSession, results, "variant string, n_features int, rmse double"
    )


def split_comparison(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Split by each of ``keys`` and report the train/test sizes, the rows leaked through teammates and the RMSE.

    Counting leaked rows requires a second scan.
    """
    holdout_flags = {key: is_held_out(key) for key in keys}
    # Encode each row's split as one letter per key (T = train, H = holdout), so each set is a union of patterns.
    split_pattern = concat(
        *(when(flag, "H").otherwise("T") for flag in holdout_flags.values())
    )
    columns = [*features, label]
    moments_by_pattern = moments_by(df, columns, split_pattern)
    leak_counts = count_leaked_rows(df, holdout_flags)

    def merge_split_moments(key_index: int, split_code: str) -> Moments:
        parts = (
            moments
            for pattern, moments in sorted(moments_by_pattern.items())
            if pattern[key_index] == split_code
        )
        return sum(parts, Moments.empty(columns))

    results = []
    for key_index, key in enumerate(keys):
        train = merge_split_moments(key_index, "T")
        test = merge_split_moments(key_index, "H")
        results.append(
            (
                key,
                train.n,
                test.n,
                leak_counts[key],
                solve(train, features, label).rmse(test, label),
            )
        )
    ddl = (
        "split_key string, n_train bigint, n_test bigint, n_leaked bigint, rmse double"
    )
    return create_local_df(df.sparkSession, results, ddl)
