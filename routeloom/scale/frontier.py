"""Graph traversal where each step's cost scales with the frontier rather than the whole graph."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.scale.batches import union_all
from routeloom.scale.skew import SaltedTable, is_small
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

# Materialized rows are hash-bucketed by key, so a probe that hits few buckets can skip the rest.
BUCKETS = 4_096
MIN_BUCKETS = 64

# When the number of materialized step results exceeds this, the smaller half are compacted.
MAX_PARTS = 8


class Probe(NamedTuple):
    """Rows to look up, with their broadcast eligibility, bucket IDs and row count."""

    rows: DataFrame
    is_small: bool
    buckets: list[int]
    size: int

    @classmethod
    def store(cls, rows: DataFrame, key: str) -> Probe:
        metrics = F.struct(F.collect_set("bucket"), F.count("*"))
        materialized_df, (buckets, row_count) = materialize_measured(
            _bucket_by_key(rows, key), metrics
        )
        return cls(materialized_df, is_small(materialized_df), buckets, row_count)

    def narrow(self, bucketed_df: DataFrame) -> DataFrame:
        """Prune a bucketed table to the probe's buckets if there are at most ``MIN_BUCKETS``."""
        if len(self.buckets) <= MIN_BUCKETS:
            bucketed_df = bucketed_df.where(F.col("bucket").isin(self.buckets))
        return bucketed_df.drop("bucket")


class LookupTable:
    """A materialized table for repeated joins. Small probes are broadcast to avoid shuffling it.

    Bucketing is skipped if the table itself is small enough to broadcast.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._is_small = is_small(rows)
        self._rows = rows if self._is_small else materialize(_bucket_by_key(rows, key))

    def join(self, probe: Probe) -> DataFrame:
        probe_df = probe.rows.drop("bucket")
        if not probe.is_small:
            return self._salted.join(probe_df)
        lookup_df = self._rows if self._is_small else probe.narrow(self._rows)
        return lookup_df.join(F.broadcast(probe_df), self._key)

    def join_own_keys(self, probe_df: DataFrame) -> DataFrame:
        """Join an unmaterialized DataFrame whose keys are unique and all present in this table."""
        if self._is_small:
            return self._rows.join(F.broadcast(probe_df), self._key)
        return self.join(Probe.store(probe_df, self._key))

    def close(self) -> None:
        if not self._is_small:
            release_materialized(self._rows)

    @functools.cached_property
    def _salted(self) -> SaltedTable:
        return SaltedTable(self._rows.drop("bucket"), self._key)


def compute_shortest_paths(
    sources_df: DataFrame, expand: Callable[[Probe], DataFrame]
) -> DataFrame:
    """Return the minimum ``cost`` of every ``node`` reachable from ``sources_df``, at any depth.

    ``expand`` maps the frontier (nodes whose cost just decreased) to candidate costs for their
    neighbours. Each step materializes only its own candidates and looks up earlier costs to find
    the improvements.
    """
    parts: list[Probe] = []
    candidates = Probe.store(sources_df, "node")
    while candidates.size:
        frontier_df = (
            _filter_improved_costs(candidates, union_all(part.rows for part in parts))
            if parts
            else candidates.rows
        )
        parts.append(candidates)
        candidates = Probe.store(
            _least(expand(candidates._replace(rows=frontier_df))), "node"
        )
        if len(parts) > MAX_PARTS:
            parts.sort(key=lambda part: -part.size)
            dfs_to_compact = [part.rows for part in parts[MAX_PARTS // 2 :]]
            parts[MAX_PARTS // 2 :] = [
                Probe.store(_least(union_all(dfs_to_compact)), "node")
            ]
            release_materialized(*dfs_to_compact)
    return _least(union_all(part.rows for part in [*parts, candidates]))


def _filter_improved_costs(candidates: Probe, known_costs_df: DataFrame) -> DataFrame:
    known_costs_df = known_costs_df.selectExpr(
        "node AS known", "cost AS known_cost", "bucket"
    )
    same_node = F.col("node") == F.col("known")
    if candidates.is_small and not is_small(known_costs_df):
        # Safe to broadcast: the semi join leaves at most one row per candidate per materialized part.
        keys_df = F.broadcast(candidates.rows.select("node"))
        known_costs_df = F.broadcast(
            candidates.narrow(known_costs_df).join(keys_df, same_node, "left_semi")
        )
    return candidates.rows.join(
        known_costs_df, same_node & F.expr("known_cost <= cost"), "left_anti"
    )


def _least(costs_df: DataFrame) -> DataFrame:
    return costs_df.groupBy("node").agg(F.min("cost").alias("cost"))


def _bucket_by_key(rows: DataFrame, key: str) -> DataFrame:
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    return rows.withColumn("bucket", bucket).sortWithinPartitions("bucket")
