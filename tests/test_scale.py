"""The skew helpers match the built-in Spark operations and balance rows across partitions."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routeloom.scale import batches, ordered, skew, workspace
from tests.support import to_row_multiset, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def sides(spark):
    keys = ["hot"] * 60 + [None] * 20 + ["alone"] * 12 + ["a", "b", "b"]
    skewed_df = spark.createDataFrame(
        [(key, 1, n % 2) for n, key in enumerate(keys)], "k string, j int, x int"
    )
    right_rows = [
        ("hot", 1, 1),
        ("hot", 1, 2),
        ("hot", 2, 3),
        (None, 1, 4),
        ("b", 1, 5),
        ("c", 1, 6),
    ]
    return skewed_df, spark.createDataFrame(right_rows, "k string, j int, y int")


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, as_if_large, how):
    skewed_df, right_df = sides
    expected_df = skewed_df.join(right_df, ["k", "j"], how)
    for salted_df in (
        skew.salted_join(skewed_df, right_df, ["k", "j"], how),
        skew.SaltedTable(skewed_df, ["k", "j"]).join(right_df, how),
    ):
        assert salted_df.columns == expected_df.columns
        assert to_row_multiset(salted_df) == to_row_multiset(expected_df)


def test_salted_join_handles_keys_beyond_hot_key_limit(sides, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    skewed_df, right_df = sides
    assert to_row_multiset(
        skew.salted_join(skewed_df, right_df, ["k", "j"], "left")
    ) == to_row_multiset(skewed_df.join(right_df, ["k", "j"], "left"))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    facts_df = spark.range(2_000_000).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 1000) AS k", "id"
    )
    lookup_df = (
        spark.range(1000).groupBy(F.col("id").alias("k")).agg(F.count("*").alias("n"))
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        predicate = F.coalesce("n", F.lit(1)) + F.col("id") > 0
        assert (
            get_max_partition_fraction(
                facts_df.join(lookup_df, "k", "left").where(predicate)
            )
            > 0.5
        )
        assert (
            get_max_partition_fraction(
                skew.salted_join(facts_df, lookup_df, "k", "left").where(predicate)
            )
            < 0.25
        )


def test_right_join_with_small_table_avoids_shuffling_large_table(spark):
    windows_df = spark.range(2_000_000, numPartitions=8).selectExpr(
        "id % 2 * id % 1000 AS trip", "id"
    )
    trips_df = spark.range(1_002).selectExpr("nullif(id, 1001) AS trip")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = skew.salted_join(windows_df, trips_df, "trip", "right")
        assert (
            get_max_partition_fraction(joined_df.where("id IS NULL OR id % 7 = 0"))
            < 0.25
        )
        assert rows(joined_df.agg(F.count("id"), F.count_if(F.isnull("id")))) == [
            (2_000_000, 501)
        ]


def test_hot_keys_are_counted_once_per_table_read(
    spark, odd_dir, as_if_large, monkeypatch
):
    original_count = skew._count_hot_keys
    count_calls = []
    monkeypatch.setattr(
        skew, "_count_hot_keys", lambda df: count_calls.append(1) or original_count(df)
    )
    routes_df = spark.read.parquet(f"{odd_dir}/routes.parquet")
    for num_reads in (1, 2):
        trips_df = spark.read.parquet(f"{odd_dir}/trips.parquet")
        for columns in (["route_id"], ["trip_id", "route_id"]):
            skew.salted_join(trips_df.select(columns), routes_df, "route_id")
        assert len(count_calls) == num_reads


def test_replicate_rows_numbers_and_distributes_copies(spark, as_if_large):
    counts_df = spark.createDataFrame(
        [("a", 0), ("b", 1), (None, 5), ("c", 1001)], "k string, n bigint"
    )
    replicated_df = skew.replicate_rows(counts_df, "n", "copy")
    assert to_row_multiset(replicated_df) == to_row_multiset(
        (key, copy + 1) for key, n in rows(counts_df) for copy in range(n)
    )
    assert get_max_partition_fraction(replicated_df) < 0.25


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_with_next_row_matches_window_lead(spark, span):
    rng = random.Random(1)
    starts = {"a": -20, "b": 0, "c": 40}
    data = [
        (k, n, rng.choice([None, n]))
        for k, start in starts.items()
        for n in rng.sample(range(start, 90), 15)
    ]
    df = spark.createDataFrame(data, "k string, n int, v int")
    expected_df = df.withColumn(
        "next", F.lead(F.struct("v")).over(Window.partitionBy("k").orderBy("n"))
    )
    columns = ["k", "n", F.isnull("next"), "next.v"]
    result_df = ordered.with_next_row(df, ["k"], ["n"], span, ["v"])
    assert to_row_multiset(result_df.select(columns)) == to_row_multiset(
        expected_df.select(columns)
    )


def test_with_prefix_sum_matches_exclusive_running_sum(spark):
    rng = random.Random(2)
    data = [
        (rng.choice(["a", "b", None]), rng.choice([1, 2, 3, None]), n, rng.randrange(4))
        for n in range(80)
    ]
    df = spark.createDataFrame(data, "k string, block int, n int, amount int")
    prefix_sum = F.sum("amount").over(
        Window.partitionBy("k").orderBy("block", "n")
    ) - F.col("amount")
    result_df = ordered.with_prefix_sum(df, ["k"], ["block"], ["n"], F.col("amount"))
    assert to_row_multiset(result_df) == to_row_multiset(
        df.withColumn("total_before", prefix_sum)
    )


def test_run_concurrently_propagates_job_group_and_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "together")
    try:
        job_groups = batches.run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), "ab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "together", "b": "together"}
    with pytest.raises(ZeroDivisionError):
        batches.run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_release_materialized_deletes_only_temp_tables_in_checkpoint_dir(
    spark, tmp_path
):
    temp_df = workspace.materialize(spark.range(3))
    stored_df = workspace.store(spark.range(3), str(tmp_path / "kept"))
    temp_file = temp_df.inputFiles()[0].removeprefix("file://")
    assert temp_file.startswith(
        workspace.get_checkpoint_folder(spark).removeprefix("file:")
    )
    workspace.release_materialized(temp_df, stored_df)
    assert not Path(temp_file).exists()
    assert stored_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=sc))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert workspace.get_checkpoint_folder(configured_spark) == "hdfs:///shared"
