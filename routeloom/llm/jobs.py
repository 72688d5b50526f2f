"""Ready-to-run corpus jobs. Each takes ``(spark, data_dir)`` and reports on a whole table.

Reports contain checksums instead of texts and ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.credentials import STRONG_RULES, find_secrets
from routeloom.llm.decontamination import find_leaks
from routeloom.llm.frames import text_or_empty
from routeloom.llm.jaccard import JaccardJoin
from routeloom.llm.language import (
    extract_declared_language,
    identify_languages,
    extract_visible_text,
)
from routeloom.llm.letter_models import CharTrigramModels
from routeloom.llm.packing import pack_documents
from routeloom.llm.personal_data import ENTITY_KINDS, find_personal_data
from routeloom.llm.quality import QualityModel
from routeloom.llm.sharding import assign_shards
from routeloom.llm.spans import format_spans, filter_by_kind
from routeloom.llm.tables import read_corpus
from routeloom.llm.token_files import TokenStore
from routeloom.llm.tokenizing import get_tokenizer_path
from routeloom.llm.top_k import quantise, top_inner_products
from routeloom.scale.workspace import resolve_output_folder


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal data and of terms that could disclose it."""
    findings = find_personal_data(read_corpus(spark, data_dir))
    return _build_span_report(findings, "personal_data", list(ENTITY_KINDS))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, or the parts of a credential."""
    return _build_span_report(
        find_secrets(read_corpus(spark, data_dir)), "secrets", list(STRONG_RULES)
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Pages use text, markup and URL.

    Each row has either a ``page_id`` or a ``doc_id``. A document's source is used as its host.
    """
    docs = read_corpus(spark, data_dir)
    models = CharTrigramModels.fit(docs)
    html = F.col("html")
    pages = read_corpus(spark, data_dir, "pages").withColumns(
        {"doc_id": F.col("page_id"), "text": extract_visible_text(html)}
    )
    page_languages = identify_languages(
        pages, models, F.col("url"), extract_declared_language(html)
    )
    return identify_languages(docs, models, F.col("source")).unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's quality. A quarter of the documents are ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = QualityModel.fit(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(read_corpus(spark, data_dir), words=3, threshold=0.9).groups()


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and the number of matched words."""
    findings = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return findings.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.aggregate("leaks.matched_words", F.lit(0), lambda acc, x: acc + x).alias(
            "matched_words"
        ),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and report checksums."""
    store = TokenStore(spark, resolve_output_folder(spark, target, "token_files"))
    store.write(
        read_corpus(spark, data_dir), get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack similar documents into 2,048-token sequences and report each piece's position."""
    return training_pieces(read_corpus(spark, data_dir)).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Return the pieces of 2,048-token byte-level BPE sequences, with a checksum of their ids."""
    pieces = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=1, length=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Split documents into contiguous shards balanced by bytes and report the assignments."""
    sharded = assign_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), shards
    )
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty(sharded).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard moves every boundary, so no assignment is guaranteed for that case.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _build_span_report(
    findings: DataFrame, span_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    spans = F.col(span_column)
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
