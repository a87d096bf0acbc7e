"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter, and no
step collects all of a node's neighbours in one task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import lookup_join
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column ``edge_list``.

    The root is the minimum node of the component. The algorithm converges when neither step
    changes an edge, at which point every component is a star centred on its root.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root"), "edges")
    steps = cycle((_large_star, _small_star))
    n_unchanged_steps = 0
    while n_unchanged_steps < 2:
        next_edges = next(steps)(edges.drop("moved"))
        deduplicated = next_edges.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        deduplicated, metrics = materialize_with_metrics(
            deduplicated, "edges", moved=F.bool_or("moved")
        )
        drop_materialized(edges)
        edges = deduplicated
        n_unchanged_steps = 0 if metrics["moved"] else n_unchanged_steps + 1
    return edges.drop("moved")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbors, ["root"], "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_moved = F.col("root") != F.col("lowest")
    return lookup_join(edges, _min_neighbors(edges), ["node"], "left").select(
        F.when(is_moved, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        is_moved.alias("moved"),
    )
