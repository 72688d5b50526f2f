import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom.llm import jobs, jobs_sql, top_k
from routeloom.llm.top_k import NormBucket, quantise, top_inner_products
from tests.llm.corpora import create_df, run_duckdb_query, with_clashing_columns
from tests.support import to_row_multiset, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    def filter_valid(records):
        return [
            (n, v)
            for n, v in records
            if n is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(vectors)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("dimensions, spread", [(2, 0.02), (12, 1.0)])
def test_matches_brute_force_across_buckets_and_blocks(
    spark, monkeypatch, dimensions, spread
):
    size_overrides = {
        "SEEDS": 40,
        "BUCKET_SIZE": 32,
        "MIN_CELL": 100,
        "QUERIES_PER_BLOCK": 40,
    }
    for name, value in (
        size_overrides | {"QUERIES_PER_STEP": 16, "PAIR_COST": 1}
    ).items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(600, dimensions))
    points *= (
        100
        * rng.lognormal(0, spread, (600, 1))
        / np.linalg.norm(points, axis=1)[:, None]
    )
    points[400:] = points[7]
    edge_cases = [
        (700, None),
        (701, [1, None]),
        (None, [9, 9]),
        (702, []),
        (703, [0, 0]),
        (704, [-50]),
    ]
    vectors = [
        *enumerate(points.astype(int).tolist()),
        *edge_cases,
        (705, [90, 1]),
        (705, [90, 1]),
    ]
    queries = vectors[:600:7] + edge_cases
    result_df = top_inner_products(
        create_df(spark, queries + queries[:3], VECTOR_SCHEMA),
        with_clashing_columns(
            create_df(spark, vectors, VECTOR_SCHEMA), "length", "cell"
        ),
        k=5,
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        brute_force_top_k(queries, vectors, 5)
    )


def test_scores_beyond_double_precision_and_fewer_than_k_candidates(spark):
    vectors = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    vectors_df = create_df(spark, vectors, VECTOR_SCHEMA)
    assert to_row_multiset(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == to_row_multiset(brute_force_top_k(vectors, vectors, 5))


def test_coordinate_pruning_keeps_all_vectors_meeting_cosine_threshold():
    points = np.random.default_rng(0).normal(size=(2_000, 4))
    points /= np.linalg.norm(points, axis=1)[:, None]
    bucket = NormBucket(points, np.ones(2_000))
    for query in points[:50]:
        candidates = set(bucket.within_angle(query, 0.97))
        assert set(np.flatnonzero(points @ query >= 0.97)) <= candidates
        assert len(candidates) < 200


def test_quantise_scales_valid_vectors_and_returns_null_for_invalid(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [None], None]
    vectors_df = create_df(spark, [(vector,) for vector in vectors], "v array<float>")
    assert rows(vectors_df.select(quantise(F.col("v"), 256))) == [
        ([128, -1],),
        *[(None,)] * 4,
    ]


def test_empty_inputs(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        rows(top_inner_products(empty_df, single_row_df, 3))
        == rows(top_inner_products(single_row_df, empty_df, 3))
        == []
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, jobs_sql.BEST_MATCHING_VECTORS)
    assert to_row_multiset(
        jobs.best_matching_vectors(spark, corpus_dir)
    ) == to_row_multiset(expected)
