"""The questions in this file are synthetic test data."""

from routeloom.llm import jobs
from routeloom.llm.decontamination import decontaminate, find_leaks
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import to_row_multiset, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "{0} walks {3} {5} to the market and {1} walks {4} {6} to the river. If {2} then walks "
    "{7} {8} back home, how much further has {9} gone?"
)
ORIGINAL_QUESTION = QUESTION.format(
    "Tom", "Ana", "Tom", 3, 5, "miles", "miles", 3, "miles", "Tom"
)
SHORT_QUESTION = "Name the largest moon of it"
BENCHMARK_ROWS = [
    (1, ORIGINAL_QUESTION),
    (4, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes or no"),
    (5, None),
    (None, ""),
]


def inside_prose(passage):
    return f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"


def test_detects_verbatim_and_reparameterised_items(spark, as_if_large, tiny_chunks):
    consistent_params = [
        "Mary Lee",
        "Bo",
        "Mary Lee",
        "12.5",
        "seven",
        "km",
        "km",
        "12.5",
        "km",
        "Mary Lee",
    ]
    inconsistent_params = ["Al", "Bo", "Cy", 1, 2, "km", "feet", 9, "yards", "Di"]
    cases = {
        inside_prose(ORIGINAL_QUESTION): ((1, False),),
        ORIGINAL_QUESTION.upper().replace(" ", " | "): ((1, False),),
        inside_prose(" ".join(ORIGINAL_QUESTION.split()[5:19])): ((1, False),),
        f"{generate_text(3, 30_000)} {ORIGINAL_QUESTION}": ((1, False),),
        inside_prose(QUESTION.format(*consistent_params)): ((1, True),),
        f"{SHORT_QUESTION}? {ORIGINAL_QUESTION}": ((1, False), (2, False)),
        inside_prose(QUESTION.format(*inconsistent_params)): (),
        inside_prose(" ".join(ORIGINAL_QUESTION.split()[5:14])): (),
        "Yes or no": (),
    }
    docs = [
        *enumerate(cases),
        (0, inside_prose(ORIGINAL_QUESTION)),
        (None, inside_prose(ORIGINAL_QUESTION)),
    ]
    docs += make_edge_case_documents()
    input_df = with_clashing_columns(create_df(spark, docs), "leaks")
    result_df = find_leaks(
        input_df,
        with_clashing_columns(create_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA)),
    )
    assert result_df.columns == input_df.columns
    assert to_row_multiset(
        (doc_id, tuple((leak["item_id"], leak["reparameterised"]) for leak in leaks))
        for doc_id, leaks in rows(result_df.select("doc_id", "leaks"))
    ) == to_row_multiset((doc_id, cases.get(text, ())) for doc_id, text in docs)


def test_detects_short_and_numeric_items_by_full_match(spark, tiny_chunks):
    items = [
        "What is 128 + 47 * 3 - 19?",
        "Convert 5 miles 300 yards to kilometers",
        "Sort 5, 3, 8, 1, 9",
        "Tom gave Ana 5 dollars",
        "Who is Mara Van Dorn?",
        "10 20 30 40 50",
        "What is 6 * 6 - 2?",
        "Find the total: 1 kg 2 lb 3 oz 4 mg 5 tons 6 grams 7 ounces 8 pounds",
        None,
    ]
    cases = {
        "What is 128 + 47 * 3 - 19?": [(0, 6, False)],
        "What is 7.5+twenty-one × 4 − twenty-two?": [(0, 6, True)],
        "Convert 7 feet 20 inches to meters": [(1, 7, True)],
        "Sort 7, 2, 6, 4, 0": [(2, 6, True)],
        "Bo gave Mary Lee 7 euros": [(3, 5, True)],
        "10 20 30 40 50": [(5, 5, False)],
        "What is 9 * 9 - 4?": [(6, 5, True)],
        "Find the total: 9 kg 8 lb 7 oz 6 mg 4 tons 3 grams 2 ounces 1 pounds": [
            (7, 19, True)
        ],
        "What is 9 * 8 - 4?": [],
        "What is 64 - 12 / 5 + 7?": [],
        "What is 64 + 12 * 5 - that?": [],
        "What is 64?": [],
        "Convert 7 feet 20 feet to feet": [],
        "Table 7, 2, 6, 4, 0": [],
        "Who is Bo?": [],
        "1 2 3 4 5": [],
    }
    docs_df = create_df(spark, enumerate([*map(inside_prose, cases), None, "", "+-+"]))
    actual = sorted(
        rows(find_leaks(docs_df, create_df(spark, enumerate(items), BENCHMARK_SCHEMA)))
    )
    assert [
        [
            (leak["item_id"], leak["matched_words"], leak["reparameterised"])
            for leak in leaks
        ]
        for _, _, leaks in actual
    ] == [*cases.values(), [], [], []]


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    docs_df = create_df(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, "harmless"),
            (None, ORIGINAL_QUESTION),
            (None, None),
        ],
    )
    clean_df = decontaminate(
        docs_df, create_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    )
    assert to_row_multiset(clean_df) == to_row_multiset([(1, "harmless"), (None, None)])


def test_empty_inputs(spark):
    assert rows(
        find_leaks(
            create_df(spark, [(1, SHORT_QUESTION)]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        )
    ) == [(1, SHORT_QUESTION, [])]
    assert (
        rows(
            find_leaks(
                create_df(spark, []), create_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA)
            )
        )
        == []
    )


def test_job_is_bounded_by_exact_matches_and_8gram_overlap(spark, corpus_dir):
    def build_ngram_sql(table):
        return rf"""(
            SELECT *, unnest([w[i:i + 7] FOR i IN range(1, len(w) - 6)]) AS gram
            FROM (SELECT #1, regexp_extract_all(lower(text), '\pL+') AS w FROM {table})
        )"""

    exact_match_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    overlap_sql = f"SELECT doc_id FROM {build_ngram_sql('documents')} JOIN {build_ngram_sql('benchmark')} USING (gram)"
    report_df = jobs.contamination_report(spark, corpus_dir)
    flagged = set(rows(report_df.where("contaminated").select("doc_id")))
    exact_matches, overlap_matches = (
        set(run_duckdb_query(corpus_dir, sql)) for sql in (exact_match_sql, overlap_sql)
    )
    assert set() < exact_matches <= flagged <= overlap_matches
