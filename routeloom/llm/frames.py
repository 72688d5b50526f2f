"""Helpers for building document keys, sizing shuffles and joining findings back to source rows."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.arrays import CHUNK_BYTES
from routeloom.scale.skew import (
    has_small_inputs,
    get_shuffle_partitions,
    estimate_input_bytes,
)
from routeloom.scale.workspace import materialize

PARTITION_BYTES = 64 << 20

# The Bloom filter on document ids is capped at 32 MB.
FILTER_BITS_PER_ID = 24
MAX_FILTER_BITS = 2**28

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def fingerprint(text: Column) -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key(docs: DataFrame) -> Column:
    """Build a null-safe join key that identifies a document even if ids are null or duplicated."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        fingerprint(text_or_empty(docs)).alias("fingerprint"),
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join materialized ``findings``, which must have at most one row per ``key``."""
    base_docs = docs.drop(*findings.drop("key").columns)
    return _join_sparse_findings(base_docs, findings, row_key(base_docs), "left")


def anti_join_findings(docs: DataFrame, findings: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose ``key`` is not in the materialized ``findings``."""
    return _join_sparse_findings(docs, findings, key, "left_anti")


def bloom_might_contain(docs: DataFrame, findings: DataFrame) -> Column:
    """Build a Bloom filter predicate for ids that appear in a ``key`` of materialized ``findings``.

    There are no false negatives. The filter size is capped, so the false positive rate rises when
    there are too many findings.
    """
    num_words = min(findings.count() * FILTER_BITS_PER_ID, MAX_FILTER_BITS) // 64 + 1

    def hash_to_index_and_mask(doc_id: Column) -> tuple[Column, Column]:
        id_hash = F.xxhash64(doc_id.cast("bigint"))
        positions = (
            F.shiftright(id_hash, shift).cast("int") for shift in (40, 46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        )
        return F.pmod(id_hash, F.lit(num_words)).cast("int"), functools.reduce(
            _bitwise_or, bits
        )

    ordered_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    bloom_filter = materialize(
        docs.sparkSession.range(num_words)
        .selectExpr("int(id) AS word", "0L AS bits")
        .union(findings.select(*hash_to_index_and_mask(F.col("key.doc_id"))))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(ordered_words.alias("words"))
    )
    word_index, mask = hash_to_index_and_mask(docs["doc_id"])
    return F.get(bloom_filter.scalar(), word_index).bitwiseAND(mask) == mask


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count for shuffling full rows: the session's, or more for large tables."""
    return max(
        get_shuffle_partitions(rows.sparkSession),
        estimate_input_bytes(rows) // PARTITION_BYTES,
    )


def ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Keep row order stable across task retries by materializing plans that contain a shuffle."""
    has_shuffle = "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    return materialize(rows) if has_shuffle else rows


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Make Spark delete each step's shuffle files as soon as its result is materialized.

    Otherwise they remain until garbage collection, and a job needs disk space for all steps at once.
    """
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, width: int = 1
) -> contextlib.AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python tasks to ``width * CHUNK_BYTES``, to match ``chunks``.

    Otherwise Spark sends 10,000 texts per batch, and both the JVM and Python retain buffers of that
    size for later steps.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(width * CHUNK_BYTES))


@contextlib.contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _join_sparse_findings(
    docs: DataFrame, findings: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join findings to documents, most of which have none.

    If the findings are too large to broadcast, a Bloom filter lets those documents skip the shuffle.
    """

    def apply_join(rows: DataFrame) -> DataFrame:
        return rows.join(findings, key == findings["key"], how).drop(findings["key"])

    if has_small_inputs(findings):
        return apply_join(docs)
    might_match = bloom_might_contain(docs, findings)
    return apply_join(docs.where(might_match)).unionByName(
        docs.where(~might_match), allowMissingColumns=True
    )


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
