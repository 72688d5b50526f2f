import csv
import io
import random
import re
from decimal import Decimal

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from routeloom.model import FEED_FILES
from routeloom.operators import integrity, normalize
from routeloom.plans import tables_sql
from routeloom.sources import csv_feed
from routeloom.sources.csv_feed import CsvFiles, read_feed
from routeloom.sources.warehouse import Warehouse
from tests.small_town import EXPECTED_ROW_COUNTS, write_csv_files
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    to_row_multiset,
    get_query_plan,
    rows,
    settings,
    write_tables,
)

STOP_COLUMNS = ["stop_id", "stop_name", "parent_station", "platform_code"]


def test_csv_load_matches_parquet_load(spark, city_dir, tmp_path):
    # CSV cannot distinguish empty strings from null, so convert them to null in the Parquet copy.
    records = {}
    for name, file in FEED_FILES.items():
        table = pq.read_table(f"{city_dir}/{name}.parquet")
        if file.order_matters:
            table = table.sort_by("line_no").drop_columns("line_no")
        pyarrow.csv.write_csv(table, tmp_path / file.file_name)
        records[name] = [
            {k: v for k, v in row.items() if v != ""} for row in table.to_pylist()
        ]
    parquet_dir = write_tables(tmp_path / "parquet", **records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        network = normalize.build_network(read_feed(spark, str(tmp_path)))
        for name, sql in tables_sql.NETWORK.items():
            assert_matches_sql(network[name], parquet_dir, sql)


def test_resolves_columns_by_name_and_reads_only_empty_fields_as_null(spark, tmp_path):
    stops_csv = (
        "\ufeffplatform_code,extra,stop_name,parent_station,stop_id\r\n"
        'NA,x,"a ""b"", c\\",,007\r\n'
        "\r\n"
        '"",x, padded ,null,#8\r\n'
        "short\r\n"
    )
    stops_df = read_feed(
        spark, write_csv_files(tmp_path, {"stops.txt": stops_csv})
    ).stops
    assert rows(stops_df.orderBy("line_no").select(STOP_COLUMNS)) == [
        ("007", 'a "b", c\\', None, "NA"),
        ("#8", " padded ", "null", None),
        (None, None, None, "short"),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "names", [["plain", "a,b", 'q"q'], ["plain", "two\nlines", '"\n\n,"\r\nx']]
)
def test_preserves_order_and_content_across_file_splits(spark, tmp_path, names, ending):
    rng = random.Random(3)
    records = [
        (f"S{n}", rng.choice(names), None, rng.choice(names)) for n in range(2000)
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=ending).writerows([STOP_COLUMNS, *records])
    folder = write_csv_files(tmp_path, {"stops.txt": buffer.getvalue()})
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        stops_df = read_feed(spark, folder).stops
        assert rows(stops_df.orderBy("line_no").select(STOP_COLUMNS)) == records


@pytest.mark.parametrize(
    ("field", "name"), [("plain", "plain"), ('"two\nlines"', "two\nlines")]
)
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, field, name):
    stops_csv = f'{",".join(STOP_COLUMNS)}\nS1,5" gauge\nS2,{field}\nS3,6" gauge\n'
    stops_df = read_feed(
        spark, write_csv_files(tmp_path, {"stops.txt": stops_csv})
    ).stops
    assert rows(stops_df.orderBy("line_no").select("stop_name")) == [
        ('5" gauge',),
        (name,),
        ('6" gauge',),
    ]


def test_unparsable_values_become_null_and_are_reported(spark, tmp_path):
    overrides = {
        "fare_attributes.txt": "fare_id,price,agency_id\nF1,free,1\nF2,4.3,one\n",
        "frequencies.txt": "trip_id,start_time,end_time\nT1,7h30,\n",
    }
    folder = write_csv_files(tmp_path, overrides)
    fares_df = read_feed(spark, folder).fare_attributes.select(
        "fare_id", "price", "agency_id"
    )
    assert sorted(rows(fares_df)) == [("F1", None, 1), ("F2", Decimal("4.30"), None)]
    report_df = integrity.unparsable_values(read_feed(spark, folder, typed=False))
    assert sorted(rows(report_df.drop("line_no"))) == [
        ("fare_attributes.txt", "agency_id", "one"),
        ("fare_attributes.txt", "price", "free"),
        ("frequencies.txt", "start_time", "7h30"),
    ]


def test_missing_optional_files_read_as_empty(spark, tmp_path):
    overrides = {"fare_rules.txt": None, "frequencies.txt": None, "itinerario.csv": ""}
    network = normalize.build_network(
        read_feed(spark, write_csv_files(tmp_path, overrides))
    )
    assert to_row_multiset(network.linha.select("fk_id_tarifa")) == {(None,): 6}
    assert to_row_multiset(network.viagem.select("hora_inicio")) == {("00:00",): 5}


def test_missing_required_column_raises(spark, tmp_path):
    feed = read_feed(
        spark, write_csv_files(tmp_path, {"stop_times.txt": "trip_id,stop_id\n"})
    )
    with pytest.raises(ValueError, match="stop_sequence"):
        feed.frames()


@pytest.mark.parametrize("landed_as", ["file", "pieces"])
def test_parallel_read_handles_unescaped_quotes_and_multiline_fields(
    spark, tmp_path, monkeypatch, landed_as
):
    monkeypatch.setattr(csv_feed, "LINES_PER_STRETCH", 20)
    monkeypatch.setattr(csv_feed, "PIECES_PER_BLOCK", 100)
    raw_to_parsed = {
        "São 🚏": "São 🚏",
        '5" gauge': '5" gauge',
        'a""b"': 'a""b"',
        '"two\r\nS9,like,a,record\n"': "two\r\nS9,like,a,record\n",
        '"\n,""\n\n"""': '\n,"\n\n"',
        '"long' + "\nline" * 90 + '"': "long" + "\nline" * 90,
    }
    rng = random.Random(4)
    raw_records = [
        rng.choices(list(raw_to_parsed), [9, 9, 9, 5, 5, 1], k=4) for _ in range(500)
    ]
    line_endings = ["\n", "\r\n", "\n\n"]
    lines = (
        ",".join(record) + rng.choice(line_endings)
        for record in [STOP_COLUMNS, *raw_records]
    )
    content = "".join(lines).encode("utf-8-sig")
    (tmp_path / "stops.txt").write_bytes(content)
    chunks = [
        {
            "piece_no": start - 500,
            "file_name": "stops.txt",
            "content": content[start : start + 7],
        }
        for start in range(0, len(content), 7)
    ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.openCostInBytes": "0",
    }
    if landed_as == "file":
        with settings(spark, split_conf):
            files = CsvFiles.in_folder(spark, str(tmp_path))
    else:
        files = CsvFiles.from_pieces(
            spark.createDataFrame(build_arrow_table("feed_csv", chunks))
        )
    assert files._offsets.count() > 100
    assert sorted(rows(files.feed().stops.select("line_no", *STOP_COLUMNS))) == [
        (line_no, *map(raw_to_parsed.get, record))
        for line_no, record in enumerate(raw_records, 1)
    ]


def test_read_plan_has_single_scan_and_no_shuffle(spark, tmp_path):
    stops_csv = f'{",".join(STOP_COLUMNS)}\nS1,"two\nlines"\nS2,plain\n'
    stops_df = read_feed(
        spark, write_csv_files(tmp_path, {"stops.txt": stops_csv})
    ).stops
    plan = get_query_plan(stops_df, "formatted")
    assert len(re.findall(r"ReadSchema: .*is_piece", plan)) == 1
    assert "hashpartitioning" not in plan
    assert sorted(rows(stops_df.select("line_no", "stop_name"))) == [
        (1, "two\nlines"),
        (2, "plain"),
    ]


def test_counts_lines_without_extra_scan(spark, as_if_large):
    lines = [",".join(STOP_COLUMNS), *(f"S{n}" for n in range(9))]
    line_rows = [
        ("stops.txt", index // 4, index, text) for index, text in enumerate(lines)
    ]
    schema = "file_name string, stretch bigint, place bigint, text string"
    read_count = spark.sparkContext.accumulator(0)
    lines_rdd = spark.sparkContext.parallelize(line_rows, 2).map(
        lambda line: read_count.add(1) or line
    )
    files = CsvFiles(spark.createDataFrame(lines_rdd, schema))
    assert files.feed().stops.count() == 9
    assert read_count.value == 2 * len(lines)


@pytest.mark.parametrize("extra", ["extra", '"an\n\nextra\ncolumn\n"'])
def test_line_numbers_with_leading_blank_lines_and_empty_or_duplicate_records(
    spark, monkeypatch, extra
):
    monkeypatch.setattr(csv_feed, "LINES_PER_STRETCH", 2)
    header = ",".join([extra, *STOP_COLUMNS])
    contents = {
        "stops.txt": "\n" * 5 + header + '\n,S1\n,S1\n\n\n\n\n,,\n,,"a\n\n\nb"\n\n',
        "fare_rules.txt": "fare_id,route_id",
        "frequencies.txt": "\n\n",
    }
    chunks = [
        {"piece_no": index, "file_name": name, "content": content.encode()}
        for index, (name, content) in enumerate(contents.items())
    ]
    feed = CsvFiles.from_pieces(
        spark.createDataFrame(build_arrow_table("feed_csv", chunks))
    ).feed()
    assert sorted(rows(feed.stops.select("line_no", "stop_id", "stop_name"))) == [
        (1, "S1", None),
        (2, "S1", None),
        (3, None, None),
        (4, None, "a\n\n\nb"),
    ]
    assert rows(feed.fare_rules) == rows(feed.frequencies) == []


def test_load_reports_invalid_utf8_and_validates_files_before_overwrite(
    spark, tmp_path
):
    folder = write_csv_files(tmp_path / "feed")
    warehouse = Warehouse(spark, tmp_path / "tables")
    # Deliberately encode as Latin-1 to produce invalid UTF-8.
    stops_path = tmp_path / "feed" / "stops.txt"
    stops_path.write_bytes(stops_path.read_text(encoding="utf-8").encode("latin-1"))
    warehouse.load_csv_feed(CsvFiles.in_folder(spark, folder))
    assert rows(spark.read.parquet(f"{warehouse.location}/unparsable_values")) == [
        ("stops.txt", 1, "stop_name", "M\N{REPLACEMENT CHARACTER}ier", None)
    ]
    invalid_feed_dir = write_csv_files(tmp_path / "broken", {"trips.txt": None})
    with pytest.raises(ValueError, match="trips.txt"):
        warehouse.load_csv_feed(CsvFiles.in_folder(spark, invalid_feed_dir))
    assert dict(rows(warehouse.row_counts())) == EXPECTED_ROW_COUNTS
