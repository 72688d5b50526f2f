"""Check that Python workers receive text in bounded batches and keep a compact word cache."""

import itertools
import string
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routeloom.llm import arrays, frames
from routeloom.llm.tokenizing import PieceEncoder, get_tokenizer_path
from tests.llm.corpora import generate_text

CHUNK_BYTES = 20_000


def test_cached_words_are_not_stored_as_python_objects():
    encoder = PieceEncoder(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    words = list(map("".join, itertools.product(string.ascii_lowercase, repeat=3)))
    texts = pa.array([" ".join(words)])
    blocks_before = sys.getallocatedblocks()
    cold_cache_ids, _ = encoder.encode(texts)
    assert sys.getallocatedblocks() - blocks_before < len(words) / 10
    assert encoder.encode(texts)[0].tolist() == cold_cache_ids.tolist()


@pytest.mark.parametrize(
    "stage, module",
    [
        ("language_id", "letter_models"),
        ("near_duplicates", "shingles"),
        ("decontamination", "decontamination"),
        ("packing", "packing"),
    ],
)
def test_tasks_receive_text_in_bounded_batches(
    spark, tmp_path, monkeypatch, stage, module
):
    docs = [
        {
            "doc_id": n,
            "text": generate_text(n, 200),
            "lang": "en",
            "source": "s",
            "n_chars": 0,
        }
        for n in range(200)
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    benchmark_table = pa.table({"item_id": [1], "text": [generate_text(500, 30)]})
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    bounded_count, oversized_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_chunks = arrays.chunks

    def chunks_spy(batches, *columns, **kwargs):
        for batch in batches:
            if "text" in columns:
                (
                    bounded_count if batch.nbytes < 2 * CHUNK_BYTES else oversized_count
                ).add(1)
            yield from original_chunks([batch], *columns, **kwargs)

    monkeypatch.setattr(frames, "CHUNK_BYTES", CHUNK_BYTES, raising=False)
    monkeypatch.setattr(f"routeloom.llm.{module}.chunks", chunks_spy)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    assert (bounded_count.value > 1, oversized_count.value) == (True, 0)
    assert spark.conf.get(conf_key) == original_value
