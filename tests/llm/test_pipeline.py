from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routeloom.llm.tables import SCHEMAS
from tests.llm.corpora import (
    SYLLABLES,
    create_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows

BENCHMARK_TEXT = generate_text(500, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 120, language), language)
    for n, language in enumerate([*SYLLABLES] * 6)
]
# The password is fake test data.
BAD_DOCS = [
    (100, "12345 67890 ???", None),
    (101, "Это совсем другой язык, и его никто не размечал", None),
    (102, CLEAN_DOCS[0][1], "en"),
    (103, CLEAN_DOCS[1][1] + " ende", "de"),
    (104, f"{generate_text(104, 60)} {BENCHMARK_TEXT} {generate_text(105, 60)}", "en"),
    (
        105,
        f"{generate_text(106, 60)} password = made-up-42 {generate_text(107, 60)}",
        "en",
    ),
    (106, None, "en"),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": lang,
            "source": "s",
            "n_chars": len(text or ""),
        }
        for n, text, lang in CLEAN_DOCS + BAD_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(docs), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    segments = (
        corpus_pipeline.run(spark, small_dir, str(tmp_path)).toArrow().to_pylist()
    )
    stage_outputs = {
        name: pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    }
    ids_by_stage = {
        name: sorted(table["doc_id"].to_pylist())
        for name, table in stage_outputs.items()
    }
    clean_ids = list(range(len(CLEAN_DOCS)))
    assert ids_by_stage == {
        "language_id": sorted([*clean_ids, 2, 102, 103, 104, 105]),
        "near_duplicates": [*clean_ids, 104, 105],
        "decontamination": [*clean_ids, 105],
        "secrets": [*clean_ids, 105],
    }
    assert {tuple(table.column_names) for table in stage_outputs.values()} == {
        tuple(corpus_pipeline.DOCUMENT_COLUMNS)
    }
    final_docs = {row["doc_id"]: row for row in stage_outputs["secrets"].to_pylist()}
    assert (
        final_docs[105]["text"]
        == f"{generate_text(106, 60)} [SECRET] {generate_text(107, 60)}"
    )
    assert final_docs[105]["n_chars"] == len(final_docs[105]["text"])
    assert all(final_docs[n]["text"] == text for n, text, _ in CLEAN_DOCS)
    packed_counts = Counter()
    for segment in segments:
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        segment["doc_id"]: segment["doc_tokens"] for segment in segments
    }
    assert sorted(packed_counts) == ids_by_stage["secrets"]


def test_interrupted_run_resumes_from_completed_stage(
    spark, small_dir, tmp_path, capsys
):
    argv = [small_dir, str(tmp_path), "--start-at", "packing"]
    (tmp_path / "secrets").mkdir()
    with pytest.raises(FileNotFoundError, match="secrets"):
        corpus_pipeline.main(argv)
    with pytest.raises(ValueError, match="language_id"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path), start_at="unknown")
    create_df(spark, CLEAN_DOCS[:2], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/secrets", "append"
    )
    corpus_pipeline.main(argv)
    assert set(pq.read_table(tmp_path / "packing")["doc_id"].to_pylist()) == {0, 1}
    assert {path.name for path in tmp_path.iterdir()} == {"secrets", "packing"}
    assert "|2|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "records", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, records):
    docs_df = with_clashing_columns(create_df(spark, records, SCHEMAS["documents"]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes[:5]
    dropped_ids = {
        "language_id": [901, 902, 903, 905, 906, None],
        "near_duplicates": [911],
    }
    expected = Counter(doc_id for doc_id, _ in records) - Counter(
        dropped_ids.get(name, [])
    )
    assert Counter(row[0] for row in rows(result_df)) == expected
