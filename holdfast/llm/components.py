"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import materialize
from holdfast.operators.joins import skew_aware_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node. Self-loops are ignored.

    Alternates large-star and small-star steps, which attach a node's larger and smaller neighbours to its neighbourhood
    minimum, until only stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
    count never grows, the number of rounds is logarithmic in component size, and adjacency lists are never collected.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    lowest = F.col("lowest")
    # Orient each edge from the larger node to the smaller.
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("neighbour"),
    )
    edges = edges.filter(node != neighbour)
    while True:
        edges = materialize(edges.distinct(), "links")
        reverse = edges.select(neighbour.alias("node"), node.alias("neighbour"))
        stats = (
            edges.union(reverse)
            .groupBy("node")
            .agg(F.min(neighbour).alias("lowest"), F.count("*").alias("degree"))
        )
        stats = materialize(
            stats.withColumn("lowest", F.least(node, lowest)), "neighbourhoods"
        )
        if stats.filter((lowest < node) & (F.col("degree") > 1)).isEmpty():
            return stats.select("node", lowest.alias("root"))

        large_star = skew_aware_lookup(
            reverse, stats.drop("degree"), "node", "neighbour"
        )
        large_star = large_star.select(
            neighbour.alias("node"), lowest.alias("neighbour")
        )
        min_neighbours = materialize(
            large_star.groupBy("node").agg(F.min(neighbour).alias("lowest")),
            "neighbourhoods",
        )
        joined = skew_aware_lookup(large_star, min_neighbours, "node", "neighbour")
        edges = joined.select(
            F.when(neighbour == lowest, node).otherwise(neighbour), lowest
        ).toDF("node", "neighbour")
