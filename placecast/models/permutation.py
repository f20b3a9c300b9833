"""Permutation importance: the increase in model error when one feature is shuffled across rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from placecast.functions.numeric import to_double_array, quoted
from placecast.models.comparison import predictions_by_model, with_predictions
from placecast.models.store import AnyModel
from placecast.operators.evaluation import compute_metrics
from placecast.operators.layout import (
    DUPLICATE_INDEX,
    repartition_with_duplicate_index,
    repartition_if_small,
)
from placecast.operators.ordering import with_running_totals
from placecast.schema import FEATURES, LABEL, PREDICTION
from placecast.settings import SEED
from placecast.sources.scratch import materialize
from placecast.sources.tables import create_local_df

_UNSHUFFLED = -1


def with_permuted_values(
    df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``donated``, an array of the ``columns`` values from a random row, sampled without replacement.

    Rows are numbered slice by slice in two independent random orders, then self-joined on the row number.
    """
    indexed_df = materialize(
        repartition_with_duplicate_index(df, df.columns)
    ).withColumn("n", lit(1))

    def with_random_row_number(salt: int) -> DataFrame:
        sort_key = xxhash64(
            lit(seed), lit(salt), DUPLICATE_INDEX, *map(quoted, df.columns)
        )
        return with_running_totals(indexed_df, [], sort_key, ["n"])

    permuted_df = with_random_row_number(0).select(
        "running_n", to_double_array(columns).alias("donated")
    )
    return (
        with_random_row_number(1)
        .join(permuted_df, "running_n")
        .select(*map(quoted, df.columns), "donated")
    )


def permutation_importance(
    models: Mapping[str, AnyModel],
    test_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's RMSE on all finite rows of ``test_df`` before and after shuffling each feature alone.

    ``importance`` is the RMSE increase. It ranks each model's features, with ties broken by feature order. Each row is
    replicated per feature within its task, and rescored only where the permutation changes its value.
    """
    paired_df = materialize(
        with_predictions(
            models,
            with_permuted_values(test_df.select(*features, label), features, seed),
        )
    )
    unchanged_df = _explode_by_feature(paired_df, features).filter("is_unchanged")
    changed_df = _explode_by_feature(repartition_if_small(paired_df), features).filter(
        "NOT is_unchanged"
    )
    exprs = (
        f"if(shuffled = {i}, donated[{i}], {name}) AS {name}"
        for i, name in enumerate(map(quoted, features))
    )
    rescored_df = predictions_by_model(
        models,
        changed_df.selectExpr("shuffled", quoted(label), *exprs),
        ["shuffled", label],
    )
    scored_df = rescored_df.union(
        unchanged_df.unpivot(["shuffled", label], list(models), "model", PREDICTION)
    )
    metrics = {
        row[:2]: row[2:]
        for row in compute_metrics(
            scored_df, ["model", "shuffled"], label, ["rmse"]
        ).collect()
    }

    results = []
    for name in models:
        n, base_rmse = metrics.get((name, _UNSHUFFLED), (0, None))
        increases = [
            (feature, *_rmse_increase(base_rmse, metrics.get((name, i), (0, None))[1]))
            for i, feature in enumerate(features)
        ]
        ranked = enumerate(sorted(increases, key=lambda row: -(row[-1] or 0)), start=1)
        results += [
            (name, feature, n, base_rmse, rmse, increase, rank)
            for rank, (feature, rmse, increase) in ranked
        ]
    metrics_ddl = "n_test bigint, base_rmse double, shuffled_rmse double, importance double, rank int"
    return create_local_df(
        test_df.sparkSession, results, f"model string, feature string, {metrics_ddl}"
    )


def _explode_by_feature(paired_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into an ``_UNSHUFFLED`` copy and one per ``shuffled`` feature, flagging unchanged copies."""
    feature_index = explode(sequence(lit(_UNSHUFFLED), lit(len(features) - 1)))
    exploded_df = paired_df.withColumn(
        "own_values", to_double_array(features)
    ).withColumn("shuffled", feature_index)
    return exploded_df.withColumn(
        "is_unchanged", expr("get(own_values, shuffled) <=> get(donated, shuffled)")
    )


def _rmse_increase(
    base: float | None, shuffled: float | None
) -> tuple[float | None, float | None]:
    """Return the shuffled RMSE and its increase over ``base``. Rounding from summation order counts as exactly 0."""
    if base is None or shuffled is None:
        return None, None
    return (
        (base, 0.0)
        if math.isclose(shuffled, base, rel_tol=1e-13)
        else (shuffled, shuffled - base)
    )
