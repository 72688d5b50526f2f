"""Graph algorithms: station hierarchy, connected components, shortest paths and PageRank.

Each algorithm iterates a join until convergence, with no depth limit. State is materialized to
shared storage after each pass, so a lost executor costs at most one pass, and only a small summary
is returned to the driver. Searches process only their frontier. Algorithms that scan all edges
first assign numeric ids to the stops, because numbers are cheaper to shuffle than string ids.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled, set_fingerprint
from routeloom.model import Feed
from routeloom.operators.calls import get_trip_calls, trip_hops
from routeloom.scale.batches import union_all
from routeloom.scale.flows import run_power_iteration
from routeloom.scale.frontier import LookupTable, Probe, compute_shortest_paths
from routeloom.scale.skew import SaltedTable, broadcast_if_small, is_small, salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

# Number of iterations that run as a single query and share one shuffle of the edges.
STEPS_PER_PASS = 10

# Building shortcuts takes several passes over the edges, so a search runs this many steps first.
STEPS_WITHOUT_SHORTCUTS = 6

# The longest shortcut edge spans 2 ** SHORTCUT_LEVELS stops.
SHORTCUT_LEVELS = 8

# Radius, in hops, within which a node picks its representative in one connected components pass.
MERGE_RADIUS = 6


def station_roots(feed: Feed) -> DataFrame:
    """Return each stop's root ancestor and depth; ``status`` is ok, dangling or cycle.

    Uses pointer jumping: each pass replaces a stop's ancestor with that ancestor's own ancestor,
    which doubles the depth covered.
    """
    stops = feed.stops.where(filled("stop_id"))
    parents = stops.groupBy("stop_id").agg(F.min("parent_station").alias("parent"))
    known_ids = stops.select(
        F.col("stop_id").alias("parent"), F.lit(True).alias("known")
    ).distinct()
    ancestry = salted_join(parents, known_ids, "parent", "left").select(
        "stop_id",
        F.when(~filled("parent"), "ok")
        .when(~filled("known"), "dangling")
        .alias("status"),
        F.when(F.col("known"), F.col("parent"))
        .otherwise(F.col("stop_id"))
        .alias("ancestor"),
        filled("known").cast("bigint").alias("depth"),
    )
    unresolved_count = None
    while True:
        previous_count = unresolved_count
        ancestry, unresolved_count = materialize_measured(
            ancestry, F.count_if(~filled("status"))
        )
        # Each pass resolves a stop while any acyclic chain remains. The rest lead into cycles.
        if unresolved_count in (0, previous_count):
            break
        ancestors = ancestry.toDF("ancestor", "status", "next_ancestor", "further")
        unresolved = ancestry.where(~filled("status")).drop("status")
        advanced = salted_join(unresolved, ancestors, "ancestor").select(
            "stop_id", "status", "next_ancestor", F.col("depth") + F.col("further")
        )
        ancestry = ancestry.where(filled("status")).union(advanced)
    return ancestry.select(
        "stop_id",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(filled("status"), F.col("ancestor")).alias("root_id"),
        F.when(filled("status"), F.col("depth")).cast("int").alias("depth"),
    )


def network_components(feed: Feed) -> DataFrame:
    """Find the connected components of stops linked by trips, labelled by smallest stop id."""
    calls = feed.stop_times.select("trip_id", "stop_id").where(
        filled("trip_id", "stop_id")
    )
    # Linking a trip's stops to one anchor stop gives the same components as linking all pairs.
    # Choosing the anchor by hash makes overlapping trips tend to share it.
    anchor = F.min_by("stop_id", F.xxhash64("stop_id")).alias("anchor")
    anchors = broadcast_if_small(calls.groupBy("trip_id").agg(anchor))
    anchor_edges = salted_join(calls, anchors, "trip_id")
    nodes, edges = _numbered(
        anchor_edges.drop("trip_id").distinct().toDF("from_stop", "to_stop")
    )
    labelled = materialize(
        _map_to_representatives(
            nodes, "node", _find_component_representatives(edges.toDF("a", "b"))
        )
    )
    components = labelled.groupBy("node").agg(
        F.min("stop_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(labelled, components, "node").drop("node")


def busiest_stop(feed: Feed) -> DataFrame:
    """Return the ``stop_id`` with the most ``stop_times`` rows, breaking ties by smallest id."""
    counts = feed.stop_times.where(filled("stop_id")).groupBy("stop_id").count()
    return counts.orderBy(F.desc("count"), "stop_id").limit(1).select("stop_id")


def rides_from_hub(feed: Feed, origin: str | None = None) -> DataFrame:
    """Return the minimum number of rides from ``origin`` to each stop, or null if unreachable.

    ``origin`` defaults to the busiest stop.
    """
    calls = materialize(
        _get_deduplicated_trip_calls(feed).withColumnRenamed("stop_id", "node")
    )
    by_stop = LookupTable(calls, "node")
    by_trip = LookupTable(calls, "trip_id")

    def expand_frontier(frontier: Probe) -> DataFrame:
        boarding_aggs = F.min("stop_sequence").alias("boarded"), (
            F.min("cost") + 1
        ).alias("cost")
        boardings = by_stop.join(frontier).groupBy("trip_id").agg(*boarding_aggs)
        return by_trip.join_own_keys(boardings).where("stop_sequence > boarded")

    ride_counts = compute_shortest_paths(
        _resolve_origin(feed, origin).selectExpr("stop_id AS node", "0 AS cost"),
        expand_frontier,
    )
    for table in (by_stop, by_trip):
        table.close()
    release_materialized(calls)
    stops = feed.stop_times.select("stop_id").where(filled("stop_id")).distinct()
    return stops.join(ride_counts.toDF("stop_id", "rides"), "stop_id", "left")


def travel_time_from_hub(feed: Feed, origin: str | None = None) -> DataFrame:
    """Return the minimum in-vehicle time from ``origin`` to each reachable stop.

    ``origin`` defaults to the busiest stop. Transfers are free and waiting time is ignored.
    """
    hops = trip_hops(feed).where(filled("seconds"))
    fastest_hops = hops.groupBy("from_stop", "to_stop").min("seconds")
    edges = _TravelTimeEdges(
        materialize(fastest_hops.toDF("node", "to_node", "weight"))
    )
    start = _resolve_origin(feed, origin).selectExpr("stop_id AS node", "0L AS cost")
    travel_times = compute_shortest_paths(start, edges.offers)
    edges.close()
    return travel_times.toDF("stop_id", "travel_seconds")


def stop_importance(
    feed: Feed, damping: float = 0.85, tolerance: float = 5e-8
) -> DataFrame:
    """Compute each stop's PageRank over the distinct edges, with an L1 error below ``tolerance``.

    Dangling nodes distribute their score uniformly, which only rescales the solution of
    ``score = 1 + damping * inflow``. Iterating that equation avoids a global sum at every step.
    """
    if not (0 < damping < 1 and tolerance >= 1e-12):
        raise ValueError(
            "damping lies between 0 and 1, and the tolerance is at least 1e-12"
        )
    # Null out the unused departure times so that they are not shuffled with every row.
    untimed_calls = feed.stop_times.withColumn(
        "departure_time", F.lit(None).cast("string")
    )
    hops = trip_hops(feed.replacing(stop_times=untimed_calls))
    nodes, edges = _numbered(hops.select("from_stop", "to_stop").distinct())
    out_weights = edges.groupBy("node").agg((damping / F.count("*")).alias("weight"))
    weighted_edges = salted_join(edges, out_weights, "node")
    # The error is at most the last delta times damping / (1 - damping); normalizing can double it.
    max_delta = tolerance * (1 - damping) / (2 * damping)
    scores = run_power_iteration(
        nodes, weighted_edges, 1 / (1 - damping), max_delta, STEPS_PER_PASS
    )
    score = F.col("value")
    total = scores.agg(F.sum(score)).scalar()
    return nodes.join(scores, "node").select("stop_id", (score / total).alias("score"))


def _resolve_origin(feed: Feed, origin: str | None) -> DataFrame:
    if origin is None:
        return busiest_stop(feed)
    return feed.stop_times.sparkSession.range(1).select(F.lit(origin).alias("stop_id"))


def _get_deduplicated_trip_calls(feed: Feed) -> DataFrame:
    """Return the calls of one representative trip per distinct stop pattern."""
    calls = get_trip_calls(feed).drop("departure")
    pattern = set_fingerprint("stop_sequence", "stop_id").alias("pattern")
    patterns = calls.groupBy("trip_id").agg(pattern)
    representative_trips = patterns.groupBy("pattern").agg(
        F.min("trip_id").alias("trip_id")
    )
    return calls.join(representative_trips.select("trip_id"), "trip_id")


class _TravelTimeEdges:
    """Materialized edges for one search, extended with shortcuts if the search runs deep."""

    def __init__(self, edges: DataFrame):
        self._levels = [edges]
        self._table = LookupTable(edges, "node")
        self._steps = itertools.count()

    def offers(self, frontier: Probe) -> DataFrame:
        """Return candidate costs one hop from ``frontier``, or more if the edges can be broadcast.

        An extra hop over broadcast edges is cheaper than materializing a step.
        """
        if next(self._steps) == STEPS_WITHOUT_SHORTCUTS:
            self._table.close()
            self._levels = _with_shortcuts(self._levels[0])
            self._table = LookupTable(union_all(self._levels), "node")
        candidates = self._table.join(frontier).selectExpr(
            "to_node AS node", "cost + weight AS cost"
        )
        edges = union_all(self._levels)
        for _ in range(STEPS_PER_PASS - 1 if is_small(edges) else 0):
            candidates = (
                candidates.groupBy("node")
                .agg(F.min("cost").alias("cost"))
                .join(F.broadcast(edges), "node", "left")
                .selectExpr(
                    "stack(2, node, cost, to_node, cost + weight) AS (node, cost)"
                )
                .where(filled("node"))
            )
        return candidates

    def close(self) -> None:
        self._table.close()
        release_materialized(*self._levels)


def _with_shortcuts(edges: DataFrame) -> list[DataFrame]:
    """Return the edges plus shortcut edges that span 2, 4, 8, ... stops of non-branching paths.

    A shortcut has the same weight as the path it covers, so results are unchanged. A search then
    traverses a path of length n in about log2(n) steps.
    """
    levels = [edges]
    for _ in range(SHORTCUT_LEVELS):
        out_edge = F.struct("to_node", "weight")
        chain_edges = (
            levels[-1]
            .groupBy("node")
            .agg(
                F.count("*").alias("ways"),
                F.array(F.min(out_edge), F.max(out_edge)).alias("ends"),
            )
            .where("ways <= 2")
            .select("node", F.inline(F.array_distinct("ends")))
        )
        next_edges = chain_edges.toDF("to_node", "beyond", "further")
        shortcuts, shortcut_count = materialize_measured(
            salted_join(chain_edges, next_edges, "to_node", measured_on=levels[-1])
            .where("node != beyond")
            .groupBy("node", F.col("beyond").alias("to_node"))
            .agg(F.min(F.col("weight") + F.col("further")).alias("weight")),
            F.count("*"),
        )
        levels.append(shortcuts)
        if not shortcut_count:
            break
    return levels


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a numeric ``node`` id per stop, and the edges keyed by ``node`` and ``to_node``."""
    edges = materialize(edges)
    stops = edges.select(
        F.explode(F.array("from_stop", "to_stop")).alias("stop_id")
    ).distinct()
    nodes = materialize(stops.withColumn("node", F.monotonically_increasing_id()))
    indexed_edges = edges
    for stop_col, node_col in (("from_stop", "node"), ("to_stop", "to_node")):
        indexed_edges = salted_join(
            indexed_edges, nodes.toDF(stop_col, node_col), stop_col, measured_on=edges
        )
    return nodes, indexed_edges.select("node", "to_node", *edges.columns[2:])


def _find_component_representatives(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's representative, ``leader``.

    Each pass contracts every node into the node with the lowest hash in its neighbourhood, which
    removes a constant fraction of the nodes for any graph topology (after Bögeholz, Brand and
    Todor, "In-database Connected Component Analysis", 2020). Node id hashes never collide.
    """
    endpoints = F.explode(F.array("a", "b"))
    contractions = []
    for seed in itertools.count():
        # Expand each edge into both directions, plus a self-loop on each endpoint.
        symmetric_edges = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("to_node")
        )
        adjacency, edge_count = materialize_measured(
            symmetric_edges.distinct(), F.count("*")
        )
        representatives = adjacency.where("node = to_node").toDF("node", "leader")
        if not edge_count:
            break
        out_edges = SaltedTable(adjacency, "node")
        min_by_hash = F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias(
            "leader"
        )
        for _ in range(MERGE_RADIUS):
            representatives = (
                out_edges.join(representatives)
                .groupBy(F.col("to_node").alias("node"))
                .agg(min_by_hash)
            )
        contractions.append(materialize(representatives))
        edges = adjacency.where("node < to_node").toDF("a", "b")
        edges = _map_to_representatives(
            _map_to_representatives(edges, "a", contractions[-1]),
            "b",
            contractions[-1],
            edges,
        ).where("a != b")
    for contraction in reversed(contractions):
        representatives = _map_to_representatives(
            contraction, "leader", representatives
        )
    return representatives


def _map_to_representatives(
    rows: DataFrame,
    column: str,
    representatives: DataFrame,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Replace the node in ``column`` with its representative, if it has one."""
    representatives = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("merged_into")
    )
    joined = salted_join(rows, representatives, column, "left", measured_on)
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )
