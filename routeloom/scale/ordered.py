"""Window functions over groups that may be too large for one task.

Each group is split into blocks along its sort order. The window runs within each block, and one
summary row per block passes boundary values or offsets between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``row_no``.

    Spark applies the limit to every input partition before the shuffle, so large groups do not
    cause skew.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_no).where(F.col("row_no") <= n)


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    span: int,
    values: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``values`` from the next row in the group (null for the last row).

    ``keys`` and ``order_by`` must not contain nulls. The first ``order_by`` column must be an
    integer, and each block covers ``span`` of its values. Rows below ``span`` need no summary, so
    when all groups are small, file statistics prune the second scan of ``df``.
    """
    payload = F.struct(*values)
    blocked_df = df.withColumn(
        "_block", F.greatest(integer_divide(order_by[0], span), F.lit(0))
    )
    previous_block = F.lag("_block", default=0).over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    boundaries_df = (
        blocked_df.where(F.col(order_by[0]) >= span)
        .groupBy(*keys, "_block")
        .agg(F.min_by(payload, F.struct(*order_by)).alias("_handover"))
        .withColumn("_block", previous_block)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    return (
        blocked_df.withColumn("next", F.lead(payload).over(block_window))
        .join(boundaries_df, [*keys, "_block"], "left")
        .withColumn("next", F.coalesce("next", "_handover"))
        .drop("_block", "_handover")
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the preceding rows in the group.

    Each group is sorted by ``block_by``, then by ``order_by``, with nulls first.
    """
    # Struct equality is null-safe for fields, so null keys need no special handling.
    blocked_df = df.withColumn("_block", F.struct(*keys, *block_by))
    group_window = Window.partitionBy(*(f"_block.{key}" for key in keys)).orderBy(
        "_block"
    )
    offsets_df = (
        blocked_df.groupBy("_block")
        .agg(F.sum(amount).alias("_sum"))
        .select(
            "_block",
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_offset"),
        )
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocked_df.withColumn("total_before", F.sum(amount).over(block_window) - amount)
        .join(offsets_df, "_block")
        .withColumn("total_before", F.col("total_before") + F.col("_offset"))
        .drop("_block", "_offset")
    )
