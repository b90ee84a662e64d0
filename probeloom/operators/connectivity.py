"""Connected components by alternating star contractions (Kiveris et al. 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter. Minima are aggregated map-side before each shuffle, and the minimum of a hub (a
high-degree node) is broadcast to its edges, so its neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from probeloom.operators.groups import join_lookup
from probeloom.settings import MAX_MEMORY_ROWS
from probeloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another, given (node, other) edges.

    The component ID is the smallest node in the component.
    """
    graph = _canonicalize_edges(edges)
    while (status := _get_graph_status(graph)).tangled:
        graph = materialize(
            _small_star(_large_star(graph, status.has_hubs), status.has_hubs)
        )
    roots = graph.select(F.col("other").alias("node"), "other").distinct()
    return graph.union(roots).withColumnRenamed("other", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("other")
    )
    return directed_edges.filter("node != other").distinct()


def _with_smallest_neighbor(
    edges: DataFrame, endpoint_col: str, has_hubs: bool
) -> DataFrame:
    """Add `smallest`, the minimum out-neighbour of the given endpoint, or null if it has none."""
    if has_hubs:
        edges = materialize(edges)
    min_neighbors = (
        edges.groupBy("node").agg(F.min("other")).toDF(endpoint_col, "smallest")
    )
    if has_hubs:
        return join_lookup(edges, materialize(min_neighbors), [endpoint_col], "left")
    return edges.join(min_neighbors, endpoint_col, "left")


def _large_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_smallest_neighbor(edges, "other", has_hubs)
    return joined_df.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_smallest_neighbor(edges, "node", has_hubs)
    return _canonicalize_edges(
        joined_df.select(F.explode(F.array("node", "other")), "smallest")
    )


def _get_graph_status(edges: DataFrame) -> Row:
    """Return the graph's convergence and skew flags.

    `tangled` is true until convergence, when every node has either a single outgoing edge or only
    incoming edges. `has_hubs` is true if any node has too many edges for one task.
    """
    by_node = edges.unpivot([], ["node", "other"], "role", "member").groupBy("member")
    has_outgoing = F.bool_or(F.col("role") == "node")
    degree = F.count("*")
    flags = by_node.agg(
        (has_outgoing & (degree > 1)).alias("tangled"),
        (degree > MAX_MEMORY_ROWS.get(edges.sparkSession)).alias("has_hubs"),
    )
    return flags.agg(
        *(F.bool_or(name).alias(name) for name in ("tangled", "has_hubs"))
    ).first()
