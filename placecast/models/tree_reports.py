"""Explainability reports for tree models: feature importance, partial dependence and prediction dispersion."""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    transform,
    when,
)

from placecast.functions.numeric import is_finite
from placecast.models.regressors import FittedModel, assemble_features
from placecast.models.tree_response import TREE_MODELS, mean_responses
from placecast.operators.layout import repartition_if_small
from placecast.schema import PREDICTION
from placecast.sources.tables import create_local_df


def build_importance_table(
    spark: SparkSession, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Rank each model's features by their share of the squared error reduction, breaking ties by feature order."""
    rows = []
    for name, model in models.items():
        importances = [0.0] * len(model.features)
        if model.regressor is not None:
            importances = model.regressor.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(model.features, importances, strict=True), key=lambda pair: -pair[1]
        )
        rows += [(name, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return create_local_df(
        spark, rows, "model string, feature string, importance double, rank int"
    )


def build_model_text_table(
    spark: SparkSession, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Render each model as nested if/else text with feature names, one row per line."""
    rows = []
    for name, model in models.items():
        text = "" if model.regressor is None else model.regressor.toDebugString
        for index, feature in enumerate(model.features):
            text = text.replace(f"(feature {index} ", f"({feature} ")
        # Skip the first line, which contains a model UID that changes between runs.
        rows += [
            (name, line_no, line)
            for line_no, line in enumerate(text.splitlines()[1:], start=1)
        ]
    return create_local_df(spark, rows, "model string, line_no int, line string")


def partial_dependence(
    model: FittedModel, rows: DataFrame, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean prediction over ``rows`` with one feature at a time set to each of its values in ``grid``.

    Features in ``rows`` must be finite. Tree models evaluate each row once per feature, and other models once per
    grid value. Only partial aggregates are shuffled.
    """
    points = [
        (feature, float(value)) for feature, values in grid.items() for value in values
    ]
    compute_means = (
        mean_responses
        if isinstance(model.regressor, TREE_MODELS)
        else _compute_mean_predictions
    )
    means_df = compute_means(
        model, repartition_if_small(rows.select(*model.features)), points
    )
    stats_by_point = {index: stats for index, *stats in means_df.collect()}
    records = (
        (*point, *stats_by_point.get(index, (0, None)))
        for index, point in enumerate(points)
    )
    return create_local_df(
        rows.sparkSession,
        records,
        "feature string, value double, n bigint, mean_prediction double",
    )


def _compute_mean_predictions(
    model: FittedModel, rows: DataFrame, points: Sequence[tuple[str, float]]
) -> DataFrame:
    """Compute ``mean_responses`` for any model type by replicating each row per grid point within its task."""
    overrides = {feature: col(feature) for feature, _ in points}
    for index, (feature, value) in enumerate(points):
        overrides[feature] = when(col("point") == index, value).otherwise(
            overrides[feature]
        )

    point_index = explode(sequence(lit(0), lit(len(points) - 1)))
    exploded_df = rows.withColumn("point", point_index).withColumns(overrides)
    return (
        model.predict(assemble_features(exploded_df, model.features))
        .groupBy("point")
        .agg(count("*"), avg(PREDICTION))
    )


def score_with_dispersion(
    forest: FittedModel, rows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score rows with a forest, adding the minimum, maximum and standard deviation of the per-tree predictions.

    All four values are null for rows with a non-finite feature.
    """
    predictions_df = _with_tree_predictions(
        forest, assemble_features(rows, forest.features)
    )

    # Sum offsets from the minimum so that identical predictions give an exact mean and a standard deviation of 0.
    mean_sql = "lowest + aggregate(votes, 0D, (total, vote) -> total + (vote - lowest)) / size(votes)"
    variance_sql = f"aggregate(votes, 0D, (total, vote) -> total + pow(vote - {PREDICTION}, 2)) / size(votes)"
    return (
        predictions_df.select(
            *keep, when(is_finite(*forest.features), col("votes")).alias("votes")
        )
        .selectExpr("*", "array_min(votes) AS lowest", "array_max(votes) AS highest")
        .withColumn(PREDICTION, expr(mean_sql))
        .select(
            *keep,
            PREDICTION,
            "lowest",
            "highest",
            expr(f"sqrt({variance_sql})").alias("spread"),
        )
    )


def _with_tree_predictions(forest: FittedModel, assembled_df: DataFrame) -> DataFrame:
    """Add per-tree predictions as ``votes``, looking them up by the leaf indices from a single transform."""
    model = forest.regressor
    if model is None:
        return assembled_df.withColumn("votes", lit(None).cast("array<double>"))
    # Leaf indices follow the order of the leaves in the model's debug string.
    trees = model.toDebugString.split("  Tree ")[1:]
    leaf_values = [
        [float(leaf.split(maxsplit=1)[0]) for leaf in tree.split("Predict: ")[1:]]
        for tree in trees
    ]
    leaf_lookup = from_json(lit(json.dumps(leaf_values)), "array<array<double>>")
    leaves_df = model.transform(
        assembled_df, {model.leafCol: "leaves", model.predictionCol: ""}
    )
    leaf_indices = vector_to_array("leaves").cast("array<int>")
    return leaves_df.withColumn(
        "votes", transform(leaf_indices, lambda leaf, tree: leaf_lookup[tree][leaf])
    )
