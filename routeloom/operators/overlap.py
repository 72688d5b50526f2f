"""Compare routes by the stops they share.

A terminal is served by a fixed fraction of all routes, so a self-join on stop would grow
quadratically with the network. Every operator here is exact and avoids generating those pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled, integer_divide, set_fingerprint
from routeloom.model import Feed
from routeloom.operators.calls import get_route_trip_pairs, get_stops_for_trips
from routeloom.operators.lookups import PARTIAL_PREFIX, VARIANT_PREFIX
from routeloom.scale.ordered import top_n_per_group, with_prefix_sum
from routeloom.scale.skew import (
    has_small_inputs,
    salted_join,
    repartition_across_cluster,
)
from routeloom.scale.workspace import materialize

# A stop served by more than this many routes is a hub.
HUB_DEGREE = 32

# Maximum number of hubs in a route's signature. Any others are treated as ordinary stops.
SIGNATURE_LENGTH = 256

# Number of hash buckets used to rank a route's stops of equal degree.
RANK_BLOCKS = 64


def variant_overlap(feed: Feed) -> DataFrame:
    """Count the stops each partial or variant route number shares, adds and skips vs. its base."""
    prefix_pattern = rf"\A(?i:{PARTIAL_PREFIX}|{VARIANT_PREFIX})"
    routes = feed.routes.select("route_id", F.col("route_short_name").alias("number"))
    route_numbers = routes.select("number").where(filled("number")).distinct()
    variants = route_numbers.where(F.col("number").rlike(prefix_pattern)).select(
        F.col("number").alias("variant_number"),
        F.regexp_replace("number", prefix_pattern, "").alias("base_number"),
    )
    compared_numbers = (
        variants.withColumn(
            "number", F.explode(F.array("variant_number", "base_number"))
        )
        .withColumn("is_variant", F.col("number") == F.col("variant_number"))
        .drop("base_number")
    )
    compared_routes = (
        salted_join(routes, compared_numbers, "number").drop("number").distinct()
    )
    compared_trips = salted_join(
        feed.trips.select("route_id", "trip_id"), compared_routes, "route_id"
    )
    on_variant = F.col("on_variant")
    on_base = F.col("on_base")
    overlap_counts = (
        get_stops_for_trips(feed, compared_trips.drop("route_id").distinct())
        .groupBy("variant_number", "stop_id")
        .agg(
            F.max("is_variant").alias("on_variant"),
            (~F.min("is_variant")).alias("on_base"),
        )
        .groupBy("variant_number")
        .agg(
            F.count_if(on_variant & on_base).alias("shared_stops"),
            F.count_if(~on_base).alias("added_stops"),
            F.count_if(~on_variant).alias("skipped_stops"),
        )
    )
    flagged_variants = variants.join(
        route_numbers, F.col("base_number") == F.col("number"), "left"
    ).select("variant_number", "base_number", filled("number").alias("base_exists"))
    return flagged_variants.join(overlap_counts, "variant_number", "left").fillna(0)


def route_transfer_counts(feed: Feed) -> DataFrame:
    """Return exact per-route counts of stops, shared stops and routes that share a stop with it.

    Routes connected at a hub are counted with bitmaps, without generating pairs. Only routes
    connected elsewhere are paired, which is cheap because an ordinary stop has few routes.
    """
    route_stop_pairs = route_stops(feed)
    signatures = materialize(_build_hub_signatures(route_stop_pairs))
    route_hubs = signatures.select(
        "route_id", "number", F.explode("hubs").alias("stop_id")
    )
    non_hub_transfers = _find_non_hub_transfers(
        route_stop_pairs, route_hubs, signatures.drop("number")
    )
    transfers = _count_hub_transfers(signatures, route_hubs).unionByName(
        non_hub_transfers
    )
    connection_counts = transfers.groupBy("route_id").agg(
        F.sum("met").alias("connected_routes")
    )
    stop_counts = route_stop_pairs.groupBy("route_id").agg(
        F.count("*").alias("stop_count"),
        F.count_if(F.col("degree") > 1).alias("transfer_stops"),
    )
    return stop_counts.join(connection_counts, "route_id", "left").fillna(0)


def similar_routes(feed: Feed, threshold: float = 0.7) -> DataFrame:
    """Return all route pairs whose stop sets have a Jaccard similarity of at least ``threshold``.

    Routes with identical stop sets are compared once, through a single representative.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and is at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    route_stop_pairs = route_stops(feed)
    # Each stop flips one of 64 bits, so the Hamming distance between two routes' parities is a
    # lower bound on the number of stops they differ in.
    parity = F.expr("bit_xor(shiftleft(1L, hash(stop_id) & 63))").alias("parity")
    fingerprints = route_stop_pairs.groupBy("route_id").agg(
        set_fingerprint("stop_id").alias("stops"), parity
    )
    representatives = fingerprints.groupBy("stops").agg(
        F.min("route_id").alias("leader")
    )
    route_groups = materialize(
        salted_join(fingerprints, representatives, "stops").select(
            "route_id", "leader", "stops.size", "parity"
        )
    )
    representative_stats = route_groups.where(
        F.col("route_id") == F.col("leader")
    ).drop("leader")

    candidates = _find_candidate_pairs(
        salted_join(route_stop_pairs, representative_stats, "route_id"), min_similarity
    )
    stops_a, stops_b = (
        route_stop_pairs.select(F.col("route_id").alias(side), "stop_id")
        for side in "ab"
    )
    matches = (
        salted_join(stops_a, candidates, "a")
        .join(stops_b, ["b", "stop_id"])
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared_stops"))
        .where(
            _meets_jaccard_threshold(
                F.col("shared_stops"), F.col("sizes"), min_similarity
            )
        )
    )
    self_pairs = representative_stats.select(
        "route_id", "route_id", F.col("size") * 2, "size"
    )
    pairs = matches.union(self_pairs)
    for side in "ab":
        routes = route_groups.select(
            F.col("leader").alias(side), F.col("route_id").alias(f"route_{side}")
        )
        pairs = salted_join(routes, pairs, side)
    return pairs.where("a != b OR route_a < route_b").select(
        F.least("route_a", "route_b").alias("route_a"),
        F.greatest("route_a", "route_b").alias("route_b"),
        "shared_stops",
        (F.col("shared_stops") / (F.col("sizes") - F.col("shared_stops"))).alias(
            "similarity"
        ),
    )


def route_stops(feed: Feed) -> DataFrame:
    """Return distinct (route, stop) pairs with ``degree``, the number of routes at the stop."""
    route_stop_pairs = get_stops_for_trips(feed, get_route_trip_pairs(feed))
    if not has_small_inputs(route_stop_pairs):
        route_stop_pairs = materialize(route_stop_pairs)
    degrees = route_stop_pairs.groupBy("stop_id").agg(F.count("*").alias("degree"))
    return materialize(salted_join(route_stop_pairs, degrees, "stop_id"))


def _build_hub_signatures(route_stop_pairs: DataFrame) -> DataFrame:
    """For routes with hubs, return ``hubs`` by descending degree and a unique ``number`` from 1."""
    route_hubs = route_stop_pairs.where(F.col("degree") > HUB_DEGREE)
    ranked_hubs = top_n_per_group(
        route_hubs, ["route_id"], [F.desc("degree"), "stop_id"], SIGNATURE_LENGTH
    )
    sorted_hubs = F.sort_array(F.collect_list(F.struct("row_no", "stop_id")))["stop_id"]
    signatures = ranked_hubs.groupBy("route_id").agg(sorted_hubs.alias("hubs"))
    return signatures.withColumn("number", F.monotonically_increasing_id() + 1)


def _count_hub_transfers(signatures: DataFrame, route_hubs: DataFrame) -> DataFrame:
    """For each route, count the other routes that share at least one of its hubs.

    A hub's routes are encoded as bitmaps, one per bucket of 32,768 route numbers. Routes with the
    same hubs connect to the same routes, so bitmaps are ORed and counted once per distinct hub set.
    """
    bit_position = F.bitmap_bit_position("number")
    used_bytes = (integer_divide(F.max(bit_position), 8) + 1).cast("int")
    bitmaps = route_hubs.groupBy(
        "stop_id", F.bitmap_bucket_number("number").alias("block")
    ).agg(
        F.substring(F.bitmap_construct_agg(bit_position), 1, used_bytes).alias("routes")
    )
    hub_sets = signatures.groupBy("hubs").agg(F.min("number").alias("set_no"))
    hub_set_stops = repartition_across_cluster(hub_sets, "set_no").select(
        "set_no", F.explode("hubs").alias("stop_id")
    )
    connection_counts = (
        salted_join(hub_set_stops, bitmaps, "stop_id", measured_on=route_hubs)
        .groupBy("set_no", "block")
        .agg(F.bitmap_count(F.bitmap_or_agg("routes")).alias("routes"))
        .groupBy("set_no")
        .agg((F.sum("routes") - 1).alias("met"))
    )
    return salted_join(
        signatures, hub_sets.join(connection_counts, "set_no"), "hubs"
    ).select("route_id", "met")


def _find_non_hub_transfers(
    route_stop_pairs: DataFrame, route_hubs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return one row per route and connected route whose signatures have no hub in common."""
    shared_stops = route_stop_pairs.where(F.col("degree") > 1)
    non_signature_stops = shared_stops.join(
        route_hubs, ["route_id", "stop_id"], "left_anti"
    )
    route = F.col("route_id")
    other_route = F.col("other")
    pairs = (
        salted_join(
            shared_stops.select("stop_id", route.alias("other")),
            non_signature_stops,
            "stop_id",
        )
        .where(
            (route < other_route)
            | ((route > other_route) & (F.col("degree") > HUB_DEGREE))
        )
        .select(
            F.least(route, other_route).alias("a"),
            F.greatest(route, other_route).alias("b"),
        )
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(signatures.toDF(side, f"hubs_{side}"), side, "left")
    shares_hub = F.coalesce(F.arrays_overlap("hubs_a", "hubs_b"), F.lit(False))
    return pairs.where(~shares_hub).select(
        F.explode(F.array("a", "b")).alias("route_id"), F.lit(1).alias("met")
    )


def _find_candidate_pairs(
    route_stop_pairs: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return candidate pairs ``a`` < ``b``, with the sum of their stop counts as ``sizes``.

    Uses prefix and positional filtering: with each route's stops ordered rarest first, a similar
    pair must share a stop in its prefixes and have enough stops remaining from that position (Xiao
    et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Hubs sort last, so
    they rarely fall in a prefix. For routes with only hubs, the join itself prunes pairs whose
    parities differ in too many bits.
    """
    bucketed_stops = route_stop_pairs.withColumn(
        "block", F.pmod(F.xxhash64("stop_id"), RANK_BLOCKS)
    )
    prefix_stops = (
        with_prefix_sum(
            bucketed_stops, ["route_id"], ["degree", "block"], ["stop_id"], F.lit(1)
        )
        .withColumn("rest", F.col("size") - F.col("total_before"))
        .where(
            F.col("rest") * min_similarity.denominator
            >= F.col("size") * min_similarity.numerator
        )
        .where(F.col("degree") > 1)
        .select("stop_id", "route_id", "size", "rest", "parity")
    )
    prefix_stops = materialize(prefix_stops)
    prefix_a, prefix_b = (
        prefix_stops.toDF(
            "stop_id", side, f"size_{side}", f"rest_{side}", f"parity_{side}"
        )
        for side in "ab"
    )
    hamming_distance = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b")))
    max_overlap = F.least(
        "rest_a", "rest_b", integer_divide(F.col("sizes") - hamming_distance, 2)
    )
    return (
        salted_join(prefix_a, prefix_b, "stop_id")
        .withColumn("sizes", F.col("size_a") + F.col("size_b"))
        .where(F.col("a") < F.col("b"))
        .where(_meets_jaccard_threshold(max_overlap, F.col("sizes"), min_similarity))
        .select("a", "b", "sizes")
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, sizes: Column, min_similarity: Fraction
) -> Column:
    return (
        overlap * min_similarity.denominator
        >= (sizes - overlap) * min_similarity.numerator
    )
