"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.scratch import materialize, release, short_lived_tables


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, degree)`` for each node.

    ``component`` is the minimum of the node and its neighbours.
    """
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = SkewAwareLookup(neighbourhoods.drop("degree"), "node").join(
        edges, node="low"
    )
    return joined_df.select(col("component").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = SkewAwareLookup(min_neighbours, "high").join(edges)
    return joined_df.select(
        col("smallest").alias("low"), new_high.alias("high")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected ``(low, high)`` edges.

    A component is identified by its smallest node. Large-star and small-star steps (Kiveris et al.
    2014) alternate until every component is a star around that node. The number of rounds is
    roughly logarithmic in the length of its longest path. The edge count never grows, and no
    node's adjacency list is collected in a single task.
    """
    edges = materialize(edges.filter(col("low") < col("high")).distinct())
    while True:
        with short_lived_tables(edges.sparkSession) as retain:
            nodes = materialize(_summarize_neighbourhoods(edges))
            if nodes.filter(
                (col("component") < col("node")) & (col("degree") > 1)
            ).isEmpty():
                release(edges)
                return retain(nodes.drop("degree"))
            prev_edges, edges = edges, retain(_small_star(_large_star(edges, nodes)))
        release(prev_edges)
