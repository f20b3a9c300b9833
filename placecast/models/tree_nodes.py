"""Extract the nodes of fitted trees into tables.

The root is node 1. Node k routes rows whose feature value is at most its threshold to node 2k and all
other rows to node 2k + 1. A node's number therefore encodes its path from the root, one bit per level.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placecast.models.regressors import FittedModel
from placecast.models.store import regressor_path
from placecast.sources.scratch import create_scratch_folder
from placecast.sources.tables import create_local_df

_NODES_DDL = (
    "tree int, weight double, node bigint, depth int, feature string, threshold double, n bigint, "
    "prediction double, rule string"
)


class Node(NamedTuple):
    """A tree node. ``n`` and ``prediction`` are the count and mean label of the training rows that reach it.

    ``weight`` is the tree's weight: a forest averages equally weighted trees, while boosting takes a weighted sum.
    """

    tree: int
    weight: float
    node: int
    depth: int
    feature: str | None
    threshold: float | None
    n: int
    prediction: float
    rule: str


def read_nodes(
    spark: SparkSession, model: FittedModel, saved_in: str | None = None
) -> list[Node]:
    """Return the nodes of a single tree, or of each tree in an ensemble, in preorder.

    PySpark exposes tree nodes only through a saved model's Parquet files, so the model is saved first unless
    ``saved_in`` gives its directory. The node count is bounded by 2^(depth + 1) per tree, regardless of data size.
    """
    if model.regressor is None:
        return []
    model_dir = (
        regressor_path(spark, saved_in)
        if saved_in
        else f"{create_scratch_folder(spark)}/model"
    )
    if not saved_in:
        model.regressor.save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data")
    flatten_exprs = (
        ["treeID AS tree", "nodeData.*"]
        if "treeID" in model_df.columns
        else ["0 AS tree", "*"]
    )
    nodes_df = model_df.selectExpr(*flatten_exprs).selectExpr(
        "tree",
        "id",
        "leftChild",
        "rightChild",
        "rawCount",
        "prediction",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    trees = defaultdict(dict)
    for record in nodes_df.toArrow().to_pylist():
        trees[record["tree"]][record["id"]] = record
    weights = getattr(model.regressor, "treeWeights", [1.0])
    return [
        node
        for tree in sorted(trees)
        for node in _traverse_tree(trees[tree], weights[tree], model.features)
    ]


def _traverse_tree(
    records: Mapping[int, dict], weight: float, features: Sequence[str]
) -> Iterator[Node]:
    stack = [(records[0], 1, {})]
    while stack:
        record, node_number, predicates = stack.pop()
        feature = features[record["featureIndex"]] if record["leftChild"] >= 0 else None
        yield Node(
            tree=record["tree"],
            weight=weight,
            node=node_number,
            depth=node_number.bit_length() - 1,
            feature=feature,
            threshold=record["threshold"],
            n=record["rawCount"],
            prediction=record["prediction"],
            rule=" AND ".join(predicates.values()) or "TRUE",
        )
        if feature is not None:
            for child, bit, operator in (
                ("rightChild", 1, ">"),
                ("leftChild", 0, "<="),
            ):
                # A deeper predicate with the same feature and operator is stricter, so it replaces the earlier one.
                predicate = {
                    (
                        feature,
                        operator,
                    ): f"{feature} {operator} {_format_sql_double(record['threshold'])}"
                }
                stack.append(
                    (
                        records[record[child]],
                        2 * node_number + bit,
                        predicates | predicate,
                    )
                )


def _format_sql_double(value: float) -> str:
    # SQL parses a literal without an exponent as a decimal, and a long decimal may not round-trip to the same double.
    literal = repr(value)
    return (
        f"{literal}e0"
        if len(literal) > sys.float_info.dig and "e" not in literal
        else literal
    )


def build_rules_table(
    spark: SparkSession, model: FittedModel, saved_in: str | None = None
) -> DataFrame:
    """Return one row per ``Node``; ``rule`` is a SQL predicate matching exactly the rows that reach the node."""
    return create_local_df(spark, read_nodes(spark, model, saved_in), _NODES_DDL)
