"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps
preserve connectivity, never increase the edge count, and flatten each component into a star
centred on its smallest node. Each neighbourhood is aggregated to its minimum and joined back,
so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimcast.functions.columns import explode_records
from claimcast.llm.frames import aggregate_for_skew_join
from claimcast.workspace import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map nodes to their smallest reachable node, returning ``(node, component)`` stored in ``scratch``.

    ``input_edges`` has two columns of node ids, in either order. The smallest node of each component is
    omitted from the result. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = input_edges.columns
    directed_edges = input_edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    edges = scratch.store(directed_edges)
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.store(_small_star(_large_star(edges)))
        scratch.release(previous_edges)
    return edges


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add each node's component id as ``output_col``. Nodes missing from ``components`` use their own id."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined = edges.join(min_neighbours, "component", "left")
    return joined.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": col("node"), "points": True},
                {"end": col("component"), "points": False},
            ]
        )
    )
    degrees = endpoints.groupBy("end").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).count() == 0
