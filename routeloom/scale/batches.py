"""Utilities for combining, summarizing and concurrently processing multiple DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def totals(
    dfs: Mapping[str, DataFrame], name_column: str, **metrics: Column
) -> DataFrame:
    """Return one row per DataFrame with the sum of each metric, or 0 if the DataFrame is empty."""
    spark = next(iter(dfs.values())).sparkSession
    zeros_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs))).alias(name_column),
        *(F.lit(0).alias(metric_name) for metric_name in metrics),
    )
    metric_columns = [
        metric.alias(metric_name) for metric_name, metric in metrics.items()
    ]
    metric_dfs = (
        df.select(F.lit(name).alias(name_column), *metric_columns)
        for name, df in dfs.items()
    )
    sums = (F.sum(metric_name).alias(metric_name) for metric_name in metrics)
    return union_all([zeros_df, *metric_dfs]).groupBy(name_column).agg(*sums)


def row_counts(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame with its ``row_count``."""
    return totals(dfs, name_column, row_count=F.lit(1))


def compute_content_checksums(
    dfs: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Compute checksums per DataFrame for reconciling copies of the same data.

    The checksums are the row count, null count, total string length and sum of numeric values.
    """

    def compute_row_metrics(df: DataFrame) -> DataFrame:
        null_flags = (F.isnull(name).cast("int") for name in df.columns)
        string_lengths = (
            F.length(name) for name, dtype in df.dtypes if dtype == "string"
        )
        numeric_columns = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        numeric_values = (
            F.col(name).try_cast("decimal(28,2)") for name in numeric_columns
        )
        metrics = {
            "nulls": null_flags,
            "texts": string_lengths,
            "numbers": numeric_values,
        }
        return df.select(
            *(
                sum(map(F.zeroifnull, exprs), F.lit(0)).alias(name)
                for name, exprs in metrics.items()
            )
        )

    return totals(
        {name: compute_row_metrics(df) for name, df in dfs.items()},
        name_column,
        row_count=F.lit(1),
        null_values=F.col("nulls"),
        text_length=F.col("texts"),
        number_sum=F.col("numbers").cast("decimal(38,2)"),
    )
