"""Test user-supplied SQL scripts and case- and accent-insensitive string comparison."""

import pytest

from routeloom.functions.sql_text import split_statements
from routeloom.operators.adhoc import StatementError, run_script, run_sql
from tests.support import rows


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"""SELECT ';', ";", 'it\'s;', 'it''s;', r'\' AS `a;b`""",
        "-- not here; it's a comment\nSELECT 2 /* nor /* here; */ ; */",
        "SELECT 3",
    ]
    assert split_statements(";\n".join(statements)) == statements
    assert split_statements(" ;; /* nothing */ ; SELECT 1; -- the end") == ["SELECT 1"]


@pytest.mark.parametrize(
    "condition",
    [
        "nome_ponto = 'MEIER'",
        "nome_ponto IN ('méier', 'other')",
        "id_ponto = 'ś1'",
        "p.nome_ponto LIKE 'ME_ER'",
        "'🚏' || (nome_ponto) like '🚏m' || 'È%' AND nome_ponto NOT LIKE 'meier '",
        "nome_ponto LIKE :pattern",
        "id_ponto IN (WITH m AS (FROM pontos_de_onibus SELECT * WHERE trim(nome_ponto) LIKE 'mei%')"
        " SELECT lower(id_ponto) FROM m)",
    ],
)
def test_run_sql_ignores_case_and_accents_only_when_enabled(town, condition):
    query = f"SELECT nome_ponto FROM pontos_de_onibus p WHERE {condition}"
    assert rows(run_sql(town, query, pattern="mei%")) == []
    insensitive_df = run_sql(town, query, ignore_case_and_accents=True, pattern="mei%")
    assert insensitive_df.dtypes == [("nome_ponto", "string")]
    assert rows(insensitive_df) == [("Méier",)]


def test_run_script_overwrites_results_and_reports_failed_statement(
    spark, town, tmp_path
):
    run_script(
        town, "SELECT id_tarifa FROM tarifa; SELECT 1 AS n, 2 AS n", str(tmp_path)
    )
    assert spark.read.parquet(f"{tmp_path}/2").columns == ["n", "n_2"]
    with pytest.raises(StatementError, match="statement 2 failed"):
        run_script(town, "SELECT 7 AS n; SELECT nothing FROM linha", str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/1")) == [(7,)]
