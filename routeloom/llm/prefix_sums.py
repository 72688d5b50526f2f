"""Distributed prefix sums over a whole table, without shuffling it into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.llm.arrays import lengths_to_offsets
from routeloom.llm.frames import estimate_num_partitions
from routeloom.scale.workspace import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[Column], amount: Column
) -> DataFrame:
    """Compute the running total of ``amount``, which must be non-null, ordered by ``order_by``.

    Returns each row as the struct ``row``, with its ``amount``, ``rows_before``, ``amount_before``
    and the ``grand_total``. Each range partition computes local prefix sums, then adds the totals
    of the preceding partitions. Tied rows may span partitions, so hot keys are split too.
    """
    sort_columns = [f"key_{i}" for i in range(len(order_by) + 1)]
    ordered = (
        df.select(
            F.struct("*").alias("row"),
            amount.cast("bigint").alias("amount"),
            *(
                key.alias(name)
                for key, name in zip([*order_by, F.spark_partition_id()], sort_columns)
            ),
        )
        .repartitionByRange(estimate_num_partitions(df), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop(*sort_columns)
    )
    added_fields = StructType.fromDDL(
        "part bigint, rows_before bigint, amount_before bigint"
    )
    local_sums = materialize(
        ordered.mapInArrow(
            _accumulate_partition, StructType([*ordered.schema, *added_fields])
        )
    )
    partition_totals = local_sums.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    offsets = partition_totals.select(
        "part",
        partition_offset("rows").alias("row_offset"),
        partition_offset("amount").alias("amount_offset"),
        F.sum("amount").over(Window.partitionBy()).alias("grand_total"),
    )
    # Safe to broadcast: one row per partition.
    return local_sums.join(F.broadcast(materialize(offsets)), "part").select(
        "row",
        "amount",
        (F.col("row_offset") + F.col("rows_before")).alias("rows_before"),
        (F.col("amount_offset") + F.col("amount_before")).alias("amount_before"),
        "grand_total",
    )


def partition_offset(column: str) -> Column:
    """Sum ``column`` over the preceding partitions, in a table with one row per ``part``."""
    return F.sum(column).over(Window.orderBy("part")) - F.col(column)


def _accumulate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    row_count = 0
    total = 0
    for batch in batches:
        prefix_sums = total + lengths_to_offsets(batch["amount"].to_numpy())
        yield (
            batch.append_column("part", pa.array(np.full(len(batch), partition_id)))
            .append_column("rows_before", pa.array(row_count + np.arange(len(batch))))
            .append_column("amount_before", pa.array(prefix_sums[:-1]))
        )
        row_count = row_count + len(batch)
        total = prefix_sums[-1]
