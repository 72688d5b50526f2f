"""Exact top-k maximum inner product search, with vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015. A query's current k-th best score, divided by its norm and by a bucket's maximum
norm, is the minimum cosine similarity for a vector in that bucket. If it exceeds 1, the bucket is
skipped. Otherwise the bucket is pruned by norm or by coordinates, whichever is cheaper, and the
remaining candidates are scored exactly.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.scale.ordered import top_n_per_group
from routeloom.scale.skew import get_shuffle_partitions
from routeloom.scale.workspace import materialize, materialize_measured

# Norms within a length class differ by at most this factor, which gives fewer than 1,000 classes.
LENGTH_RATIO = 1.1

# Each task processes one cell of vectors from a single length class and one block of queries.
MIN_CELL, MAX_CELL = 1_024, 32_768
QUERIES_PER_BLOCK = 16_384

# Number of largest-norm vectors scored first to give each query an initial score threshold.
SEEDS = 1_024

BUCKET_SIZE = 2_048
QUERIES_PER_STEP = 256
FOCUS_COORDINATES = 3

# Scoring a single pair costs about as much as this many entries of a matrix product.
PAIR_COST = 32

# Tolerance that widens the pruning bounds, so that rounding errors never drop a valid result.
_EPSILON = 1e-6


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores are clamped to 64 bits.
    Duplicate vectors are returned separately, while queries with the same id share one ranking.
    Fewer than ``k`` vectors produce fewer rows, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = vectors.sparkSession
    vectors, vector_count = materialize_measured(_measured(vectors), F.count("*"))
    seeds = vectors.orderBy(F.desc("length"), "vec_id").limit(SEEDS).toArrow()
    add_threshold = functools.partial(
        _add_score_thresholds, spark.sparkContext.broadcast(seeds), k
    )
    queries = _measured(queries).drop("length_class").distinct()
    queries, query_count = materialize_measured(
        queries.mapInArrow(
            add_threshold, f"{queries.schema.toNullable().toDDL()}, floor double"
        ),
        F.count("*"),
    )

    cell_size = min(
        max(vector_count // get_shuffle_partitions(spark), MIN_CELL), MAX_CELL
    )
    num_blocks = max(math.ceil(query_count / QUERIES_PER_BLOCK), 1)
    class_stats = vectors.groupBy("length_class").agg(
        F.max("length").alias("longest"),
        F.ceil(F.count("*") / cell_size).alias("cells"),
    )
    class_stats = F.broadcast(materialize(class_stats))
    row_hash = F.xxhash64("vec_id", F.spark_partition_id())
    vector_tiles = vectors.join(class_stats, "length_class").select(
        *vectors.columns,
        F.pmod(row_hash, F.col("cells")).alias("cell"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))).alias(
            "block"
        ),
    )
    can_reach_threshold = F.col("length") * F.col("longest") * (1 + _EPSILON) >= F.col(
        "floor"
    )
    class_list = class_stats.agg(F.collect_list(F.struct("*"))).scalar()
    query_tiles = (
        queries.select("*", F.inline(class_list))
        .where(can_reach_threshold)
        .withColumn("block", F.pmod(row_hash, F.lit(num_blocks)))
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    )
    tile_keys = ["length_class", "cell", "block"]
    candidates = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(vector_tiles.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_tile, vector_tile: _search_tile(query_tile, vector_tile, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("row_no").alias("rank"), "vec_id", "score")


def _measured(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        rows.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        .withColumn("length", F.explode(F.array(F.sqrt(squared_norm))))
        .dropna()
        .withColumn("length_class", F.floor(F.log(LENGTH_RATIO, F.col("length") + 1)))
    )


class NormBucket:
    """A bucket of vectors sorted by descending norm."""

    def __init__(self, matrix: np.ndarray, norms: np.ndarray):
        self._matrix = matrix
        self._lengths = norms
        self._directions = _directions(matrix, norms)
        self._columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def search(
        self, queries: np.ndarray, norms: np.ndarray, thresholds: np.ndarray, top_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate hits as arrays of query indices, vector indices and scores.

        The candidates include each query's ``top_n`` best hits that meet its score threshold.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            min_norms = np.where(
                thresholds > 0, thresholds / norms * (1 - _EPSILON), -np.inf
            )
        candidate_counts = np.searchsorted(-self._lengths, -min_norms, "right")
        use_norm_pruning = candidate_counts > 0
        directions = _directions(queries, norms)
        min_cosines = np.clip(min_norms / max(self._lengths[0], 1), 0, 1)
        # Coordinate pruning only helps if the largest coordinate's feasible range excludes 0,
        # where most vectors are concentrated.
        is_selective = min_cosines**2 + np.abs(directions).max(axis=1) ** 2 > 1
        for row in np.flatnonzero(use_norm_pruning & is_selective):
            candidates = self.within_angle(directions[row], min_cosines[row])
            if len(candidates) * PAIR_COST < candidate_counts[row]:
                use_norm_pruning[row] = False
                yield np.full(len(candidates), row), candidates, self._matrix[
                    candidates
                ] @ queries[row]
        if len(rows := np.flatnonzero(use_norm_pruning)):
            scores = queries[rows] @ self._matrix[: candidate_counts[rows].max()].T
            kth = max(scores.shape[1] - top_n, 0)
            kth_scores = np.partition(scores, kth, axis=1)[:, kth, None]
            row, column = np.nonzero(
                (scores >= kth_scores) & (scores >= thresholds[rows, None])
            )
            yield rows[row], column, scores[row, column]

    def within_angle(self, direction: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return indices of vectors that may reach ``min_cosine``, by the query's largest dims."""
        focus_dims = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        angles = np.arccos(direction[focus_dims])
        max_angle = math.acos(min_cosine)
        lower = np.cos(np.minimum(angles + max_angle, math.pi)) - _EPSILON
        upper = np.cos(np.maximum(angles - max_angle, 0)) + _EPSILON
        if focus_dims[0] not in self._columns:
            order = np.argsort(self._directions[:, focus_dims[0]])
            self._columns[focus_dims[0]] = order, self._directions[order, focus_dims[0]]
        order, values = self._columns[focus_dims[0]]
        candidates = order[slice(*np.searchsorted(values, [lower[0], upper[0]]))]
        coordinates = self._directions[np.ix_(candidates, focus_dims)]
        return candidates[((coordinates >= lower) & (coordinates <= upper)).all(axis=1)]


def _directions(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.clip(matrix.astype(float) / np.maximum(norms, 1)[:, None], -1, 1)


def _to_matrices(queries: pa.Table, vectors: pa.Table) -> Iterator[np.ndarray]:
    """Yield both tables as matrices padded to one width, in a dtype that keeps products exact."""
    sizes = [
        pc.list_value_length(table["vector"]).to_numpy() for table in (queries, vectors)
    ]
    width = max(1, *(table_sizes.max() for table_sizes in sizes))
    max_score = pc.max(queries["length"]).as_py() * pc.max(vectors["length"]).as_py()
    dtype = np.float64 if max_score < 2**52 else object
    for table, size in zip((queries, vectors), sizes):
        matrix = np.zeros((len(table), width), dtype)
        matrix[np.arange(width) < size[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        yield matrix


def _search_top_k(
    queries: pa.Table, thresholds: np.ndarray, vectors: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` as (query index, vec_id, score), and the updated thresholds."""
    thresholds = thresholds.copy()
    results = [np.zeros((0, 3), np.int64)]
    if not len(queries) or not len(vectors):
        return results[0], thresholds
    vectors = vectors.sort_by([("length", "descending")])
    query_matrix, matrix = _to_matrices(queries, vectors)
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    query_norms = queries["length"].to_numpy()
    norms = vectors["length"].to_numpy()
    slices = [
        slice(start, start + BUCKET_SIZE) for start in range(0, len(ids), BUCKET_SIZE)
    ]
    buckets = [(NormBucket(matrix[span], norms[span]), ids[span]) for span in slices]
    for batch in itertools.batched(range(len(queries)), QUERIES_PER_STEP):
        batch, top_hits = np.array(batch), results[0]
        for bucket, bucket_ids in buckets:
            max_self_matches = np.unique(bucket_ids, return_counts=True)[1].max()
            hits = bucket.search(
                query_matrix[batch],
                query_norms[batch],
                thresholds[batch],
                k + max_self_matches,
            )
            new_hits = (
                np.column_stack([batch[row], bucket_ids[column], _as_int64(score)])
                for row, column, score in hits
            )
            top_hits = np.concatenate([top_hits, *new_hits])
            top_hits, ranks = _rank_hits(
                top_hits[query_ids[top_hits[:, 0]] != top_hits[:, 1]]
            )
            row, _, score = top_hits[ranks == k - 1].T
            thresholds[row] = np.maximum(
                thresholds[row], np.nextafter(score.astype(float), -np.inf)
            )
            top_hits = top_hits[ranks < k]
        results.append(top_hits)
    return np.concatenate(results), thresholds


def _as_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, 1 - 2**63, 2**63 - 1).astype(np.int64)


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
    return hits, np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])


def _add_score_thresholds(
    seeds: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, thresholds = _search_top_k(
            pa.table(batch), np.full(len(batch), -np.inf), seeds.value, k
        )
        yield batch.append_column("floor", pa.array(thresholds))


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    row, vec_id, score = _search_top_k(
        queries, queries["floor"].to_numpy(), vectors, k
    )[0].T
    return pa.table(
        {"query_id": queries["vec_id"].take(row), "vec_id": vec_id, "score": score}
    )
