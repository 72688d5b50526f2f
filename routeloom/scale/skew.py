"""Skew-resistant joins, repartitioning and row replication.

Operators aggregate before joining wherever possible. For the remaining joins, adaptive query
execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle, and
never on the nullable side of an outer join. ``salted_join`` covers the other cases.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.scale.workspace import release_materialized, materialize_measured

ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 10_000

# Grouping or sorting a row takes about 300 bytes, even one that compresses to 12 in a shuffle.
ROWS_PER_TASK = 500_000

# A row buffered for a shuffle takes about 80 bytes, regardless of its size on disk.
ROWS_PER_SCAN = 1_000_000

# By default, Spark writes shuffles of up to this many partitions without buffering rows.
MAX_UNBUFFERED_PARTITIONS = 200

# Hash buckets counted per partition, to detect hot keys that more partitions would not fix.
PARTS_PER_PARTITION = 64

# Only the most frequent keys are salted. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# A streaming job keeps reading new tables, so a session's hot key cache is reset at this size.
MAX_CACHED_COUNTS = 1_000

_measured: weakref.WeakKeyDictionary[SparkSession, dict] = weakref.WeakKeyDictionary()


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    measured_on: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Return ``skewed_df.join(other_df, on, how)``, salting hot keys to spread them across tasks.

    Rows with a hot key are assigned to salt buckets, and the matching rows in ``other_df`` are
    replicated once per bucket. Salting is skipped if either side reads only broadcastable tables,
    or if there are no hot keys.

    Hot keys are counted eagerly, in ``skewed_df`` or in ``measured_on``, an optional cheaper
    DataFrame with a similar key distribution. The choice of hot keys never affects the result.

    If the ``row_count`` of ``skewed_df`` is given, a task sorts about ``ROWS_PER_TASK`` of its rows
    at most.
    """
    keys = _as_key_list(on)
    other_is_small = has_small_inputs(other_df)
    if (other_is_small and how != "right") or has_small_inputs(skewed_df):
        return skewed_df.join(other_df, keys, how)
    if other_is_small:
        return _broadcast_right_join(skewed_df, other_df, keys)
    if measured_on is None or how == "right":
        measured_on = skewed_df
    return _join_with_salt(
        skewed_df, other_df, keys, how, _find_hot_keys(measured_on, keys), row_count
    )


class SaltedTable:
    """The skewed side of multiple joins, salted only if its partitions are unbalanced."""

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        self._rows = rows
        self._keys = _as_key_list(on)
        self._hot = (
            None if is_balanced(rows, *self._keys) else _find_hot_keys(rows, self._keys)
        )

    def join(self, other_df: DataFrame, how: str = "inner") -> DataFrame:
        return _join_with_salt(self._rows, other_df, self._keys, how, self._hot)


def repartition_if_balanced(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` unless its row counts show skew.

    Aggregations, windows and joins whose keys include ``key`` then reuse that shuffle. Skewed input
    is returned unchanged, and each downstream step shuffles it by its own finer-grained key.
    """
    load = measure_load(rows, *key)
    return (
        repartition_by_row_count(rows, load.row_count, *key)
        if load.is_balanced
        else rows
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition ``row_count`` rows by ``key``, with at most about ``ROWS_PER_TASK`` per task.

    AQE coalesces partitions by compressed size, down to one per core. When that would be too few,
    an explicit partition count prevents coalescing.
    """
    spark = rows.sparkSession
    if _fits_min_tasks(spark, row_count):
        return rows.repartition(*key)
    return rows.repartition(estimate_num_partitions(spark, row_count), *key)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased as needed to stay within ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def estimate_split_bytes(df: DataFrame) -> int | None:
    """Estimate the split size for ``ROWS_PER_SCAN`` rows, or return None if no change is needed.

    A map task for a shuffle with many partitions buffers all its rows to sort them by partition.
    Spark sizes input splits by compressed bytes, so one may contain tens of millions of rows.
    """
    spark = df.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    input_bytes = estimate_input_bytes(df)
    if (
        input_bytes
        <= conf.filesOpenCostInBytes() * spark.sparkContext.defaultParallelism
    ):
        return None
    row_count = df.count()
    if (
        row_count <= ROWS_PER_SCAN
        or estimate_num_partitions(spark, row_count) <= MAX_UNBUFFERED_PARTITIONS
    ):
        return None
    split_bytes = math.ceil(input_bytes * ROWS_PER_SCAN / row_count)
    return split_bytes if split_bytes < conf.filesMaxPartitionBytes() else None


class ShuffleLoad(NamedTuple):
    """Row count and balance of a shuffle by key. Small inputs report a row count of 0."""

    row_count: int
    is_balanced: bool


def measure_load(rows: DataFrame, *key: str) -> ShuffleLoad:
    """Count rows and check for skew on ``key`` in a single pass over the key columns."""
    if has_small_inputs(rows):
        return ShuffleLoad(0, True)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * PARTS_PER_PARTITION
    partition_stats_df = (
        rows.groupBy(F.pmod(F.hash(*key), num_buckets).alias("part"))
        .count()
        .groupBy(F.col("part") % num_partitions)
        .agg(F.sum("count").alias("count"), F.max("count").alias("largest_part"))
    )
    total = F.sum("count")
    has_skewed_partition = F.max("count") - 2 * total / num_partitions > ROWS_PER_SLICE
    has_hot_key = F.max("largest_part") - 2 * total / num_buckets > ROWS_PER_TASK
    row_count, is_skewed = partition_stats_df.agg(
        total, has_skewed_partition | has_hot_key
    ).first()
    return ShuffleLoad(row_count or 0, not is_skewed)


def max_balanced_load(num_partitions: int) -> ShuffleLoad:
    """Return the largest balanced load ``estimate_num_partitions`` maps to ``num_partitions``."""
    return ShuffleLoad(num_partitions * ROWS_PER_TASK, True)


def is_balanced(rows: DataFrame, *key: str) -> bool:
    """Return whether a shuffle by ``key`` keeps every partition within about twice the mean size.

    Scans the key columns unless the inputs are small.
    """
    return measure_load(rows, *key).is_balanced


def replicate_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1. Large counts are split across tasks."""
    starts = F.sequence(F.lit(1), F.col(count_col), F.lit(ROWS_PER_SLICE))
    ranges_df = rows.where(F.col(count_col) > 0).withColumn("_start", F.explode(starts))
    end = F.least(F.col("_start") + ROWS_PER_SLICE - 1, F.col(count_col))
    return (
        repartition_across_cluster(ranges_df, *ranges_df.columns)
        .withColumn(index_col, F.explode(F.sequence("_start", end)))
        .drop("_start", count_col)
    )


def repartition_across_cluster(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if has_small_inputs(rows) else max(cores, get_shuffle_partitions(spark))
    )
    return rows.repartition(num_partitions, *cols)


def saturates_cluster(rows: DataFrame) -> bool:
    """Return whether the source tables are large enough to give every core a scan task."""
    spark = rows.sparkSession
    task_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        estimate_input_bytes(rows) >= task_bytes * spark.sparkContext.defaultParallelism
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if it is within the broadcast threshold.

    Without the hint, Spark compares a measured size with a compressed one and may broadcast the
    larger table.
    """
    return F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return _fits_broadcast(
        rows.sparkSession, rows._jdf.queryExecution().optimizedPlan()
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether every source table is known to be within the broadcast threshold."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        _fits_broadcast(rows.sparkSession, leaves.apply(i))
        for i in range(leaves.size())
    )


def _fits_broadcast(spark: SparkSession, plan: JavaObject) -> bool:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(plan.stats().sizeInBytes())) <= threshold


def _fits_min_tasks(spark: SparkSession, row_count: int) -> bool:
    min_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return row_count <= min_tasks * ROWS_PER_TASK


def _repartition_for_join(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Apply ``repartition_by_row_count`` unless the join's own partitioning is sufficient."""
    skip_repartition = _fits_min_tasks(rows.sparkSession, row_count)
    return rows if skip_repartition else repartition_by_row_count(rows, row_count, *key)


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _broadcast_right_join(
    skewed_df: DataFrame, small_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a right join as inner plus anti join, since Spark cannot broadcast the preserved side."""
    matched_df = skewed_df.join(broadcast_if_small(small_df), keys)
    unmatched_df = small_df.join(matched_df.select(keys).distinct(), keys, "left_anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts, or None if there are no hot keys.

    The result is capped at ``MAX_HOT_KEYS`` rows, so it is safe to broadcast, and is cached by key
    columns and source tables. Re-reading a table, which may pick up different files, assigns new
    expression IDs to its columns and so triggers a recount.
    """
    keyed = rows.select(F.struct(*keys).alias("_key"))
    plan = keyed._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    cache_key = plan.semanticHash(), *(
        str(leaves.apply(i).output()) for i in range(leaves.size())
    )
    cache = _measured.setdefault(rows.sparkSession, {})
    if cache_key not in cache:
        if len(cache) >= MAX_CACHED_COUNTS:
            cache = _measured[rows.sparkSession] = {}
        cache[cache_key] = _count_hot_keys(keyed)
    return cache[cache_key]


def _count_hot_keys(keyed: DataFrame) -> DataFrame | None:
    num_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys_df, hot_key_count = materialize_measured(
        keyed.groupBy("_key")
        .count()
        .where(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", num_buckets.alias("_slices")),
        F.count("*"),
    )
    if hot_key_count:
        return hot_keys_df
    release_materialized(hot_keys_df)
    return None


def _join_with_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame | None,
    row_count: int = 0,
) -> DataFrame:
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    if hot is None:
        return _repartition_for_join(skewed_df, row_count, *keys).join(
            other_df, keys, how
        )
    is_hot_key = F.struct(*keys) == F.col("_key")
    keys_not_null = F.array_min(F.array(*(F.col(key).isNotNull() for key in keys)))

    # The partition ID spreads duplicate rows. Unlike a random salt, it is stable on task retries.
    salt = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
    salted_df = (
        skewed_df.join(F.broadcast(hot), is_hot_key, "left")
        .withColumn("_slice", F.coalesce(F.pmod(salt, F.col("_slices")), F.lit(0)))
        .drop("_key", "_slices")
    )
    salted_df = _repartition_for_join(salted_df, row_count, *keys, "_slice")
    salt_values = F.sequence(F.lit(0), F.coalesce(F.col("_slices") - 1, F.lit(0)))
    replicated_df = (
        other_df.join(F.broadcast(hot), is_hot_key & keys_not_null, "left")
        .withColumn("_slice", F.explode(salt_values))
        .drop("_key")
    )
    joined_df = salted_df.withColumn("_matched", F.lit(True)).join(
        replicated_df, [*keys, "_slice"], how
    )
    if how == "right":
        # A hot key always matches in at least one salt bucket, so drop its unmatched replicas.
        joined_df = joined_df.where(F.col("_matched") | F.col("_slices").isNull())
    return joined_df.drop("_slice", "_slices", "_matched")
