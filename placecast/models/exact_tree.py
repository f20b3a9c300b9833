"""A small regression tree built with exact greedy split finding.

MLlib picks thresholds from a sample, so its trees depend on the partitioning. This implementation evaluates every
distinct value, which makes it reproducible on any cluster and suitable for reports. Each level costs
one aggregation of the rows and one distributed sort of the distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, struct

from placecast.functions.numeric import quoted
from placecast.operators.layout import COLUMN_INDEX, VALUE, melt, repartition_if_small
from placecast.operators.ordering import with_running_totals
from placecast.schema import FEATURES, LABEL
from placecast.sources.tables import create_local_df

# Gains, and relative differences between gains, below this tolerance are treated as rounding error.
_GAIN_TOLERANCE = 1e-9

# Maps each node to its split feature and the largest value assigned to the left child.
_Splits = Mapping[int, tuple[str, float]]


def grow_exact_tree(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_depth: int = 4,
    min_leaf_rows: int = 20,
) -> DataFrame:
    """Fit a tree on ``df``, whose values must be finite, and return its nodes, numbered as in ``tree_nodes``.

    Each threshold is the midpoint of two adjacent values. Ties between splits are broken by feature order,
    then by lowest threshold.
    """
    cached_df = repartition_if_small(df.select(*features, label)).cache()
    try:
        return _build_node_table(
            cached_df,
            _choose_splits(cached_df, features, label, max_depth, min_leaf_rows),
            label,
        )
    finally:
        cached_df.unpersist()


def _choose_splits(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int,
    min_leaf_rows: int,
) -> _Splits:
    # Centre the labels to keep their sums small and avoid catastrophic cancellation in the gains.
    centred_label = (col(label) - df.agg(avg(label)).first()[0]).alias("centred")
    splits: dict[int, tuple[str, float]] = {}
    for depth in range(max_depth):
        level_df = df.withColumn("node", _leaf_node_id(splits)).filter(
            col("node") >= 2**depth
        )
        best_splits = _find_best_splits(
            melt(level_df, features, keep=["node", centred_label]), min_leaf_rows
        )
        if not best_splits:
            break
        splits |= {node: (features[index], value) for node, index, value in best_splits}
    return splits


def _leaf_node_id(splits: _Splits) -> Column:
    def build_sql(node: int) -> str:
        if node not in splits:
            return f"{node}L"
        feature, value = splits[node]
        return f"if({quoted(feature)} <= {value!r}D, {build_sql(2 * node)}, {build_sql(2 * node + 1)})"

    return expr(build_sql(1))


def _find_best_splits(
    melted_df: DataFrame, min_leaf_rows: int
) -> list[tuple[int, int, float]]:
    """Return (node, feature index, largest left value) for each node whose best gain exceeds the tolerance."""
    stats_df = melted_df.groupBy("node", COLUMN_INDEX, VALUE).agg(
        count("*").alias("n"), F.sum("centred").alias("y")
    )
    left_residual_sql = "running_y - total_y * running_n / total_n"
    gain_sql = f"try_divide(pow({left_residual_sql}, 2) * total_n / running_n, total_n - running_n)"
    candidates_df = (
        with_running_totals(stats_df, ["node", COLUMN_INDEX], col(VALUE), ["n", "y"])
        .filter(f"least(running_n, total_n - running_n) >= {max(min_leaf_rows, 1)}")
        .selectExpr("node", COLUMN_INDEX, VALUE, f"{gain_sql} AS gain")
    )
    max_gain_df = (
        candidates_df.groupBy("node")
        .agg(F.max("gain").alias("top"))
        .filter(col("top") > _GAIN_TOLERANCE)
    )
    return (
        candidates_df.join(broadcast(max_gain_df), "node")
        .filter(col("gain") >= col("top") * (1 - _GAIN_TOLERANCE))
        .groupBy("node")
        .agg(F.min(struct(COLUMN_INDEX, VALUE)).alias("first"))
        .select("node", "first.*")
        .collect()
    )


def _build_node_table(df: DataFrame, splits: _Splits, label: str) -> DataFrame:
    """Aggregate the rows of every node, and set each threshold to the midpoint of the values on either side."""
    depth = max(splits, default=0).bit_length()
    path_sql = ", ".join(f"shiftright(leaf, {shift})" for shift in range(depth + 1))
    right_value_cases = " ".join(
        f"WHEN node = {node} AND {quoted(feature)} > {value!r}D THEN double({quoted(feature)})"
        for node, (feature, value) in splits.items()
    )
    node_stats_df = (
        df.withColumn("leaf", _leaf_node_id(splits))
        .withColumn("node", expr(f"explode(array({path_sql}))"))
        .filter("node > 0")
        .groupBy("node")
        .agg(
            count("*"),
            avg(label),
            expr(f"min(CASE {right_value_cases} END)" if splits else "NULL"),
        )
    )
    nodes = []
    for node, n, prediction, right_min in sorted(node_stats_df.collect()):
        feature, left_max = splits.get(node, (None, None))
        threshold = None if feature is None else _midpoint(left_max, right_min)
        nodes.append((node, node.bit_length() - 1, feature, threshold, n, prediction))
    ddl = "node bigint, depth int, feature string, threshold double, n bigint, prediction double"
    return create_local_df(df.sparkSession, nodes, ddl)


def _midpoint(left: float, right: float) -> float:
    # Between neighbouring doubles the midpoint can round up to the value that must stay on the right.
    middle = (left + right) / 2
    return middle if middle < right else left
