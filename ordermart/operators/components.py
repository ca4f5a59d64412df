"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import with_group_aggregates
from ordermart.scratch import store, working_tables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    Uses the alternating large-star and small-star steps of Kiveris et al. (2014). They converge in
    a logarithmic number of iterations even on a long chain, and never collect adjacency lists.
    """
    with working_tables(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(_orient_edges(edge_list))
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        leaves = edges.select(F.col("node"), F.col("neighbour").alias("component"))
        roots = leaves.select(F.col("component").alias("node"), "component").distinct()
        return store(leaves.unionByName(roots))


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``neighbour``, dropping self-loops and duplicates."""
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    ).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), "node", least=F.min("neighbour")
        )
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("least", "node").alias("neighbour"),
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour = F.col("neighbour")
    min_neighbour = F.col("least")
    source_node = F.when(neighbour == min_neighbour, F.col("node")).otherwise(neighbour)
    return (
        with_group_aggregates(edges, "node", least=F.min("neighbour"))
        .select(source_node.alias("node"), min_neighbour.alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("points_down"),
        )
        .filter(F.col("points_down") & (F.col("degree") > 1))
        .isEmpty()
    )
