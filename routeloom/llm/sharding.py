"""Split a corpus into contiguous, size-balanced shards using cumulative byte counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide
from routeloom.llm.frames import text_or_empty
from routeloom.llm.prefix_sums import running_totals


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    The size is the text's UTF-8 length plus one separator byte, so a null or empty text has size 1.
    Documents are ordered by ``doc_id`` and split into equal byte ranges. Each is assigned to the
    range containing its midpoint, so a shard deviates from the target size by less than the largest
    document, and a document larger than the target can leave a shard empty. Null ids sort first,
    ties are broken by text hash, and duplicate rows get separate slots. Empty input produces no
    shards. Other columns are passed through, unless their names match one of the three new ones.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty(docs)
    with_offsets = running_totals(
        docs, [docs["doc_id"], F.xxhash64(text)], F.octet_length(text) + 1
    )
    doubled_midpoint = (2 * F.col("amount_before") + F.col("amount")).cast(
        "decimal(20,0)"
    )
    shard = integer_divide(
        doubled_midpoint * num_shards, 2 * F.col("grand_total")
    ).cast("int")
    with_offsets = with_offsets.withColumn("shard", shard)
    # Small enough to broadcast: one row per shard.
    shard_starts = F.broadcast(
        with_offsets.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    passthrough_columns = docs.drop("size", "shard", "slot").columns
    return with_offsets.join(shard_starts, "shard").select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        F.col("amount").alias("size"),
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, num_shards: int, folder: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``folder``, and read it back."""
    sharded = assign_shards(docs, num_shards)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)
