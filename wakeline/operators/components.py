"""Connected components using the alternating large-star/small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014. The number of iterations grows with the logarithm of a component's size, not with its
diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.skew import salted_join
from wakeline.storage import materialize, materialize_if_large


def _join_min_neighbours(
    edges: DataFrame, join_key: str, salt_col: str, min_neighbours: DataFrame
) -> DataFrame:
    # Salt the join to handle skew: the centre of a large component ends up on most edges.
    return salted_join(
        edges,
        min_neighbours.withColumnRenamed("node", join_key),
        [join_key],
        [salt_col],
        "left",
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.expr("high AS node")).agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _join_min_neighbours(edges, "low", "high", _get_min_neighbours(edges))
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _join_min_neighbours(edges, "high", "low", _get_min_neighbours(edges))
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = materialize(
        input_edges.selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
        .where("high != low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")
