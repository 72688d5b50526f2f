"""Pipeline from raw documents to training sequences: ``python corpus_pipeline.py --help``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. Every stage except the last returns the
``documents`` schema. The first stage drops null and empty texts, and the second drops duplicate
rows. A stage run on its own handles them as documented by its operator. Long texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.credentials import redact_secrets
from routeloom.llm.decontamination import decontaminate
from routeloom.llm.jaccard import drop_near_duplicates
from routeloom.llm.jobs import training_pieces
from routeloom.llm.language import filter_by_language
from routeloom.llm.letter_models import CharTrigramModels
from routeloom.llm.tables import read_corpus
from routeloom.scale.folders import Folder
from routeloom.scale.workspace import resolve_output_folder, store
from routeloom.session import get_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, using ``source`` as the host."""
    models = CharTrigramModels.fit(read_corpus(spark, sf_dir))
    return filter_by_language(
        docs.select(DOCUMENT_COLUMNS), models, address=F.col("source")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with different numbers and names."""
    return decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted texts."""
    redacted_df = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into segments packed into training sequences."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output under ``target`` and reading it back.

    To resume an interrupted run, set ``start_at`` to a stage name. That stage reads the previous
    stage's output from ``target``; an error is raised if the previous stage did not complete.
    """
    stage_names = [name for name, _ in STAGES]
    if start_at not in (None, *stage_names):
        raise ValueError(f"the stages are {', '.join(stage_names)}, not {start_at!r}")
    start_index = stage_names.index(start_at) if start_at else 0
    output_dir = resolve_output_folder(spark, target, "corpus_pipeline")
    df = (
        _read_stage_output(spark, f"{output_dir}/{stage_names[start_index - 1]}")
        if start_index
        else read_corpus(spark, sf_dir)
    )
    for name, stage in STAGES[start_index:]:
        df = store(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df


def _read_stage_output(spark: SparkSession, path: str) -> DataFrame:
    if not (Folder(spark, path) / "_SUCCESS").exists():
        raise FileNotFoundError(f"no stage has finished writing {path}")
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="where each stage stores its result")
    parser.add_argument(
        "--start-at", choices=dict(STAGES), help="go on with a stopped run here"
    )
    arguments = parser.parse_args(argv)
    segments_df = run(
        get_session(), arguments.data_dir, arguments.target, arguments.start_at
    )
    segments_df.agg(
        F.count_if(F.col("start") == 0).alias("documents"),
        F.count_if(F.col("offset") == 0).alias("sequences"),
        F.sum("length").alias("tokens"),
    ).show()


if __name__ == "__main__":
    main()
