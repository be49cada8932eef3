"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
min aggregation followed by a join, so a node's adjacency list is never materialised, and a
path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import look_up
from daybook.sources.folders import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest id in its component.

    Roots, and therefore isolated nodes, are omitted from the result.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = stage(edges.where(F.col("high") != F.col("low")).distinct())
    # Stage instead of checkpointing: a checkpoint keeps join size estimates, which blow up per pass.
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its lowest neighbour."""
    lowest = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return look_up(edges, lowest, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to its lowest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        look_up(edges, _lowest_neighbours(edges), "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
