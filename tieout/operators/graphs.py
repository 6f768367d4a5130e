"""Connected components and shortest paths, implemented as iterative joins and aggregations.

Neighbours are aggregated to their minimum and never collected, so high-degree nodes cost no more
than others. Each iteration is written to the checkpoint directory to truncate its lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tieout.operators.joins import lookup
from tieout.scratch import materialize

# Paths of up to this many hops are traversed one hop at a time.
_SHORT_CHAIN_LENGTH = 10
# Doubling the stride may grow the edge count by at most this factor.
_MAX_GROWTH_FACTOR = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node connected to it by edges (``a``, ``b``).

    Roots themselves have no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is roughly
    logarithmic in the size of a component, even if it is one long chain.
    """
    parent_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    while True:
        parent_edges = materialize(parent_edges.distinct())
        if _find_unconverged_nodes(parent_edges).isEmpty():
            return parent_edges
        parent_edges = _small_star(_large_star(parent_edges))


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest of ``sources`` (``node``, ``origin``) for each ``node`` that can reach one.

    Edges are directed from ``tail`` to ``head``. The result has the minimum ``hops`` and the
    smallest ``origin`` at that distance.

    The breadth-first search starts one hop at a time. For long paths, the remaining edges are
    self-joined to double the stride, provided a count shows that the join will not grow too large.
    """
    edges = materialize(edges.select("tail", "head").distinct())
    visited = materialize(
        select_shortest_paths(sources.selectExpr("node", "0 as hops", "origin"))
    )
    depth, stride = 0, 1
    while not visited.where(f"hops = {depth}").isEmpty():
        if (
            depth >= _SHORT_CHAIN_LENGTH
            and (two_hop_edges := _build_two_hop_edges(edges, visited)) is not None
        ):
            edges, stride = two_hop_edges, 2 * stride
        frontier = visited.where(f"hops > {depth - stride}")
        visited = materialize(
            select_shortest_paths(visited.union(extend_paths(frontier, edges, stride)))
        )
        depth += stride
    return visited


def extend_paths(paths: DataFrame, edges: DataFrame, stride: int = 1) -> DataFrame:
    """Extend ``paths`` (``node``, ``hops``, ``origin``) backwards along each incoming edge."""
    extended = lookup(edges, paths.withColumnRenamed("node", "head"), ["head"])
    return extended.selectExpr("tail as node", f"hops + {stride} as hops", "origin")


def select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return each node's path with the fewest ``hops``, breaking ties by smallest ``origin``."""
    shortest = F.min(struct("hops", "origin")).alias("best")
    return paths.groupBy("node").agg(shortest).select("node", "best.*")


def _build_two_hop_edges(edges: DataFrame, visited: DataFrame) -> DataFrame | None:
    """Return the two-hop edges from unvisited nodes, or None if there would be too many."""
    first_hop = edges.join(visited.selectExpr("node as tail"), "tail", "left_anti")
    first_hop = first_hop.selectExpr("tail", "head as via")
    second_hop = edges.selectExpr("tail as via", "head")
    [path_count] = (
        lookup(first_hop, second_hop.groupBy("via").count(), ["via"])
        .agg(F.sum("count"))
        .first()
    )
    if (path_count or 0) > _MAX_GROWTH_FACTOR * edges.count():
        return None
    return materialize(lookup(first_hop, second_hop, ["via"]).drop("via").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    return (
        lookup(edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left")
        .selectExpr("node", "coalesce(least, via) as root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = least, node, root) as node", "least as root"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, or have a root while being a root themselves."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) and count(*) > 1 as unsettled")
    )
    return node_status.where("unsettled")
