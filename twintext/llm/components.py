"""Connected components of a graph stored as an edge list with integer node IDs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.joins import lookup_join
from twintext.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``high`` > ``low``) to ``root``, its component's minimum.

    Each iteration picks a node's smallest neighbour as its parent, rewires edges to the parents of
    their endpoints, and shortcuts parents to grandparents, so paths shrink geometrically. See Liu
    and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019). Minima are
    aggregated map-side and the joins split skewed keys, so components can be arbitrarily large.
    """
    edges = materialize(edges.select("high", "low"))
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("high_hook"))
        )
        joined = lookup_join(edges, parents, ["high"])
        joined = lookup_join(joined, parents.toDF("low", "low_hook"), ["low"], "left")
        high_parent = F.col("high_hook")
        low_parent = F.coalesce("low_hook", "low")
        shortcut = F.when(
            F.col("low") == high_parent,
            _make_link(F.col("high"), low_parent, moved=False),
        )
        rewired = F.when(
            high_parent != low_parent, _make_link(high_parent, low_parent, moved=True)
        )
        next_edges = joined.select(F.inline(F.array(shortcut, rewired))).filter(
            F.col("high").isNotNull()
        )
        edges = materialize(
            next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if not edges.agg(F.max("moved")).first()[0]:
            members = parents.toDF("node", "root")
            return members.union(
                members.select(F.col("root").alias("node"), "root").distinct()
            )
        edges = edges.drop("moved")


def _make_link(src: Column, dst: Column, moved: bool) -> Column:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return F.struct(*endpoints, F.lit(moved).alias("moved"))


def build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce task-local edges (2 x N) to one from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[parents]])
    return star_edges[:, star_edges[0] != star_edges[1]]
