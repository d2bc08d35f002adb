"""Connected components by alternating large-star and small-star passes.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014.
The number of edges never grows, and the number of passes is logarithmic in component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from candlelake.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    src, dst = edges.columns
    stars = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    stars = stars.filter("node != root").distinct()
    while not _has_converged(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "smallest"), "root", "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    node_roles = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_status = node_roles.groupBy("id").agg(
        expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
