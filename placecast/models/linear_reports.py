"""Linear model reports: coefficients, the model equation and per-prediction feature contributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from placecast.functions.numeric import quoted
from placecast.models.linear import INTERCEPT, LinearModel
from placecast.operators.cleaning import filter_finite_rows
from placecast.operators.layout import COLUMN_INDEX, column_name
from placecast.operators.moments import Moments
from placecast.schema import PREDICTION
from placecast.sources.tables import create_local_df


def _argsort_by_abs_weight(model: LinearModel) -> list[int]:
    return sorted(
        range(len(model.weights)), key=lambda index: -abs(model.weights[index])
    )


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the intercept and the weights, ranked by absolute value with ties broken by feature order.

    Weights depend on each feature's units, so use ``effect_table`` to compare feature importance.
    """
    weights = [
        (model.features[index], index, model.weights[index], rank)
        for rank, index in enumerate(_argsort_by_abs_weight(model), start=1)
    ]
    rows = [(INTERCEPT, None, model.intercept, None), *weights] if model.n else []
    return create_local_df(
        spark, rows, "term string, feature_index int, weight double, rank int"
    )


def effect_table(
    spark: SparkSession, model: LinearModel, moments: Moments
) -> DataFrame:
    """Rank the features by absolute ``effect``: the change in prediction per training set standard deviation."""
    sd = moments.deviations(model.features)
    effects = (
        zip(model.features, model.weights, sd, model.weights * sd, strict=True)
        if model.n
        else ()
    )
    ranked = enumerate(sorted(effects, key=lambda row: -abs(row[-1])), start=1)
    ddl = "feature string, weight double, stddev double, effect double, rank int"
    return create_local_df(spark, ((*row, rank) for rank, row in ranked), ddl)


def format_equation(model: LinearModel) -> str | None:
    """Format the model as ``y = 0.400000 + (0.020000 * boosts) - ...``, largest absolute weights first."""
    if not model.n:
        return None
    terms = (
        (model.weights[index], model.features[index])
        for index in _argsort_by_abs_weight(model)
    )
    products = (
        f"{'+' if weight > 0 else '-'} ({abs(weight):.6f} * {name})"
        for weight, name in terms
    )
    return " ".join([f"y = {model.intercept:.6f}", *products])


def equation_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the result of ``format_equation`` as a single-row DataFrame."""
    return create_local_df(spark, [[format_equation(model)]], "equation string")


def top_contributions(
    model: LinearModel, df: DataFrame, keep: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features by absolute contribution for each row that can be scored.

    A contribution is the weight times the value's deviation from the training mean, so a row's contributions
    sum to its prediction minus the mean label. They are sorted within each row to avoid a shuffle.
    """
    contribution_exprs = [
        f"{weight!r}D * ({quoted(name)} - {mean!r}D)"
        for name, weight, mean in zip(
            model.features, model.weights, model.means, strict=True
        )
    ]
    entries = ", ".join(
        f"named_struct('order', -abs({expr}), '{COLUMN_INDEX}', {index}, 'contribution', {expr})"
        for index, expr in enumerate(contribution_exprs)
    )
    top_entries = F.expr(f"slice(sort_array(array({entries})), 1, {top_n})")
    return (
        model.score(filter_finite_rows(df, model.features))
        .select(*keep, PREDICTION, posexplode(top_entries).alias("position", "entry"))
        .select(*keep, PREDICTION, (col("position") + 1).alias("rank"), "entry.*")
        .select(
            *keep,
            PREDICTION,
            "rank",
            column_name(model.features).alias("feature"),
            "contribution",
        )
    )
