"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the smallest node in its ``component``.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and clusters
    of duplicates converge in one or two iterations.
    """
    node = F.col("node")
    neighbour = F.col("below")
    min_neighbour = F.col("low")
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below")
    )
    edges_df = materialize(edges_df.where(node != neighbour).distinct())
    while True:
        neighbourhoods_df = (
            edges_df.select(
                F.explode(F.array(node, neighbour)).alias("node"), neighbour
            )
            .groupBy("node")
            .agg(F.min(neighbour).alias("low"), F.count("*").alias("degree"))
        )
        labels_df, unconverged_count = materialize_measured(
            neighbourhoods_df,
            F.count_if((min_neighbour < node) & (F.col("degree") > 1)),
        )
        if not unconverged_count:
            release_materialized(edges_df)
            return labels_df.select(node, min_neighbour.alias("component"))
        # Large-star connects each node's larger neighbours to the minimum of its neighbourhood.
        # Small-star then does the same for its smaller neighbours.
        large_star_df = salted_join(
            edges_df, labels_df.select(node.alias("below"), min_neighbour), "below"
        )
        large_star_df = materialize(
            large_star_df.select(node, min_neighbour.alias("below")).distinct()
        )
        min_neighbours_df = materialize(
            large_star_df.groupBy("node").agg(F.min(neighbour).alias("low"))
        )
        rewired_node = (
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node")
        )
        small_star_df = salted_join(large_star_df, min_neighbours_df, "node").select(
            rewired_node, min_neighbour.alias("below")
        )
        previous_edges_df = edges_df
        edges_df = materialize(small_star_df.distinct())
        release_materialized(
            previous_edges_df, labels_df, large_star_df, min_neighbours_df
        )
