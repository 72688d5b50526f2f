import pytest
from pyspark.sql import functions as F

from routeloom.llm import jobs
from routeloom.llm.language import (
    extract_declared_language,
    identify_languages,
    filter_by_language,
    extract_visible_text,
)
from routeloom.llm.letter_models import CharTrigramModels
from tests.llm.corpora import (
    SYLLABLES,
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, rows

PAGE_SCHEMA = "doc_id bigint, text string, url string, markup string"


@pytest.fixture(scope="module")
def models(spark):
    # The word "x" is equally frequent in all three languages, so it carries no language signal.
    training_rows = [
        (generate_text(n, 200, lang) + " x" * 20, lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    training_rows += [(None, "en"), (None, "de"), (None, "es"), ("no label", None)]
    return CharTrigramModels.fit(
        create_df(spark, training_rows, "text string, lang string")
    )


def test_short_texts_fall_back_to_markup_host_domain_and_tld(
    spark, models, as_if_large
):
    cases = [
        ("x", "https://user@Spanish.Example.test:8080/a", None, "es"),
        ("x", "http://new.example.test/", None, "es"),
        ("x", "http://unseen.de/", None, "de"),
        ("x", None, "en", "en"),
        ("x", None, "de", "de"),
        (generate_text(1, 40, "en"), "https://spanish.example.test/b", "de", "en"),
    ]
    context_pages = [
        (generate_text(n, 40, "es"), f"https://spanish.example.test/{n}", "es")
        for n in range(20)
    ]
    context_pages += [
        (generate_text(n, 40, "de"), f"https://site{n}.de/", "de") for n in range(20)
    ]
    pages_df = create_df(
        spark,
        [(n, *page[:3]) for n, page in enumerate(cases + context_pages)],
        PAGE_SCHEMA,
    )
    actual = sorted(
        rows(identify_languages(pages_df, models, F.col("url"), F.col("markup")))
    )
    assert [(row[1], row[4]) for row in actual] == [
        (page[-1], True) for page in cases + context_pages
    ]


def test_edge_case_rows_and_unknown_scripts(spark, models):
    docs = [*make_edge_case_documents(), (1, "Это совсем другой язык")]
    result_df = identify_languages(
        with_clashing_columns(create_df(spark, docs), "language"), models
    )
    accepted = [
        (doc_id, "en", True) for doc_id in (904, None, -908, 909, 909, 911, 911)
    ]
    rejected = [(doc_id, "und", False) for doc_id in (901, 902, 903, 905, 906, None, 1)]
    assert to_row_multiset(
        result_df.select("doc_id", "text_language", "accepted")
    ) == to_row_multiset(accepted + rejected)


def test_filter_keeps_only_requested_languages(spark, models):
    docs = [(1, generate_text(1, 30, language)) for language in SYLLABLES]
    assert rows(filter_by_language(create_df(spark, docs), models, wanted=["de"])) == [
        docs[1]
    ]


def test_empty_input_and_empty_training_set(spark, models):
    assert rows(identify_languages(create_df(spark, []), models)) == []
    untrained_models = CharTrigramModels.fit(
        create_df(spark, [], "text string, lang string")
    )
    result_df = identify_languages(
        create_df(spark, [(1, "any text")]), untrained_models
    )
    assert rows(result_df) == [(1, "und", 1.0, "und", False)]


def test_extracts_declared_language_and_visible_text_from_html(spark):
    page = "<HTML class=a LANG='pt-BR'><script>x='</p>'</script><!-- c --><p>a&amp;b < c</p>"
    pages_df = create_df(
        spark, [(page,), ("<p lang=de>open<style>",), (None,)], "html string"
    )
    extracted = rows(
        pages_df.select(
            extract_declared_language(F.col("html")),
            extract_visible_text(F.col("html")),
        )
    )
    assert [(declared, text and text.split()) for declared, text in extracted] == [
        ("pt", ["a", "b", "<", "c"]),
        (None, ["open"]),
        (None, None),
    ]


def test_held_out_accuracy(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    held_out_df = docs_df.where("doc_id % 2 = 1")
    models = CharTrigramModels.fit(docs_df.where("doc_id % 2 = 0"))
    predictions_df = identify_languages(held_out_df, models, F.col("source"))
    labels = dict(rows(held_out_df.select("doc_id", "lang")))
    assert sum(labels[row[0]] == row[1] for row in rows(predictions_df)) >= 0.98 * len(
        labels
    )


def test_job_reports_every_page_and_document(spark, corpus_dir):
    report = rows(
        jobs.language_report(spark, corpus_dir).select("doc_id", "page_id", "accepted")
    )
    ids_sql = (
        "SELECT doc_id, NULL FROM documents UNION ALL SELECT NULL, page_id FROM pages"
    )
    assert to_row_multiset(row[:2] for row in report) == to_row_multiset(
        run_duckdb_query(corpus_dir, ids_sql)
    )
    assert sum(row[2] for row in report) >= 0.99 * len(report)
