import json

import pytest

from routeloom import cli
from tests import small_town
from tests.support import build_zip


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output records."""

    def run_command(*arguments):
        output_dir = tmp_path / "output"
        cli.main([*map(str, arguments), "--output", str(output_dir)])
        return [
            json.loads(line)
            for file in sorted(output_dir.glob("*.json"))
            for line in file.open()
        ]

    return run_command


def test_csv_feed_end_to_end(run, town_folder, tmp_path):
    tables_dir = tmp_path / "tables"
    counts = run("load", town_folder, tables_dir, "--weekend", "saturday_or_sunday")
    assert {
        record["table_name"]: record["row_count"] for record in counts
    } == small_town.EXPECTED_ROW_COUNTS
    assert len(run("ask", tables_dir, "weekend_routes")) == 3
    assert run(
        "ask", tables_dir, "first_stops", "number=610", "direction=0", "count=1"
    ) == [{"row_no": 1, "nome_ponto": "Méier", "sequencia": 1}]
    query = "SELECT id_linha, descricao FROM linha WHERE numero_linha = :number"
    assert run("sql", tables_dir, query, "number=007") == [
        {"id_linha": "R6", "descricao": None}
    ]
    assert len(run("publish", tables_dir, tmp_path / "site")) == 14
    url = "jdbc:derby:memory:from_cli;create=true"
    assert len(run("to-database", tables_dir, url)) == 8
    assert run("answer", url, tmp_path / "answers", "average_fare") == [
        {
            "query_name": "average_fare",
            "row_count": 1,
            "null_values": 0,
            "text_length": 0,
        }
    ]
    script = tmp_path / "checks.sql"
    script.write_text("SELECT * FROM linha WHERE numero_linha LIKE 'sp%';")
    assert run(
        "script", tables_dir, script, tmp_path / "results", "--ignore-case-and-accents"
    ) == [{"statement_no": "1", "row_count": 2}]


def test_zip_archives_end_to_end(run, tmp_path):
    landing_dir = tmp_path / "landed"
    tables_dir = tmp_path / "tables"
    for feed in ("north", "south"):
        (landing_dir / feed).mkdir(parents=True)
        (landing_dir / feed / "feed.zip").write_bytes(
            build_zip(small_town.build_feed_files({"itinerario.csv": None}))
        )
    (landing_dir / "north" / "itinerario.csv").write_text(
        small_town.FEED_FILES["itinerario.csv"]
    )
    counts = run("load-archives", landing_dir, tables_dir)
    assert {record["feed_name"]: record["linha"] for record in counts} == {
        "north": 8,
        "south": 7,
    }
    assert run("ask", tables_dir, "inactive_route_count", "--feed", "south") == [
        {"quantidade": 2}
    ]


def test_jobs_are_listed_and_run_by_name(run, city_dir, capsys):
    cli.main(["list"])
    assert "The mean ticket price." in capsys.readouterr().out
    counts = run("run", "stop_status_counts", city_dir, 'labels=["yes", "no"]')
    assert {record["status_ponto"] for record in counts} == {"yes", "no"}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["ask", "average_fare", "colour=red"], "no option colour"),
        (["ask", "first_stops", "direction=x"], "direction takes int"),
        (["ask", "routes_at_stop", "stop_name= "], "blank"),
        (["sql", "SELECT nothing FROM linha"], "UNRESOLVED_COLUMN"),
    ],
)
def test_invalid_input_exits_with_single_line_error(
    run, town_warehouse, arguments, message
):
    command, *command_args = arguments
    with pytest.raises(SystemExit, match=f"^routeloom: .*{message}.*$"):
        run(command, town_warehouse.location, *command_args)
