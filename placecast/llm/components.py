"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from placecast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``root``. The smallest node of each
    component has no output row. The number of iterations grows logarithmically with component size, and
    high-degree nodes are only aggregated or joined, so their neighbours are never collected in a single task.
    """
    edges = edges.filter("node > root").select("node", "root")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
    )
    return neighbour_bounds.filter("low < centre AND low < high").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired_edges = edges.join(min_neighbours, "node").selectExpr(
        "explode(array(node, root)) AS node", "least AS root"
    )
    return rewired_edges.filter("node > root").distinct()
