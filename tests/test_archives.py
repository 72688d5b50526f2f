import csv
import io
import os
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from routeloom.model import TABLES
from routeloom.operators import lookups
from routeloom.plans import archives as jobs
from routeloom.sources import zip_tasks
from routeloom.sources.archives import (
    StagedArchives,
    inspect_archives,
    read_cells,
    read_zip_files,
    unpack_feeds,
)
from routeloom.sources.feed_store import FeedStore
from tests import small_town
from tests.support import build_arrow_table, to_row_multiset, rows, build_zip


def download(archive_id, feed="town", day=1, changes=None, content=None):
    files = small_town.build_feed_files(changes)
    sidecar_file = files.pop("itinerario.csv").encode()
    return {
        "archive_id": archive_id,
        "feed_name": feed,
        "fetched_at": datetime(2025, 3, day),
        "zip_bytes": content or build_zip(files),
        "itinerary_csv": sidecar_file,
    }


def create_archives_df(spark, *downloads):
    table = build_arrow_table("feed_archives", downloads)
    return spark.createDataFrame(table).withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_unpack_rejects_path_traversal_and_invalid_names(spark, tmp_path):
    # Synthetic malicious entries: path traversal attempts and invalid or conflicting file names.
    rejected = [
        "../out",
        "a/../../out",
        f"{tmp_path}/out",
        "x" * 300,
        ".",
        "docs",
        "./twice",
    ]
    rejected += ["file/below", f"free/{'x' * 300}"]
    leading_names = ["docs/notes.gz", "file"]
    trailing_names = [
        "twice",
        "..hidden",
        "a b/100%.txt",
        "free",
        "/".join(["d" * 150] * 20) + "x",
    ]
    accepted = leading_names + trailing_names
    content = build_zip(
        {name: name for name in leading_names + rejected + trailing_names}
    )
    target = tmp_path / "feeds #1"
    manifest_df = unpack_feeds(
        create_archives_df(
            spark, download(5, content=content, changes={"itinerario.csv": "s"})
        ),
        target,
    )

    statuses = dict(rows(manifest_df.select("member", "status")))
    assert {name for name, status in statuses.items() if status == "rejected"} == set(
        rejected
    )
    expected = {name: name.encode() for name in accepted} | {"itinerario.csv": b"s"}
    assert read_files_recursively(target / "5") == expected
    assert [path.name for path in tmp_path.iterdir()] == [target.name]


def test_unpack_recovers_from_partial_write(spark, tmp_path):
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "stops.txt").write_text("stop_id,sto")
    unpack_feeds(create_archives_df(spark, download(1)), tmp_path)
    assert read_files_recursively(tmp_path / "1") == {
        n: text.encode() for n, text in small_town.FEED_FILES.items()
    }


def test_unpack_rerun_output_matches_manifest(spark, tmp_path):
    unpack_feeds(create_archives_df(spark, *map(download, (1, 2, 3, 4))), tmp_path)
    smaller_archive = download(
        2, content=build_zip({"stops.txt/now a folder": "x"})
    ) | {"itinerary_csv": None}
    rerun_df = create_archives_df(
        spark, download(1), smaller_archive, download(3, content=b"an error page")
    )
    written_df = unpack_feeds(rerun_df, tmp_path).where("status = 'written'")
    assert {
        f"{n}/{name}" for n, name in rows(written_df.select("archive_id", "member"))
    } == {path for path in read_files_recursively(tmp_path) if path[0].isdigit()}
    assert sorted(path.name[0] for path in (tmp_path / "_superseded").iterdir()) == [
        "2",
        "3",
        "4",
    ]


def test_sidecar_file_update_triggers_feed_reload(spark, tmp_path):
    landing_dir = tmp_path / "landed" / "town"
    store = FeedStore(spark, tmp_path / "store")
    landing_dir.mkdir(parents=True)
    (landing_dir / "feed.zip").write_bytes(download(1)["zip_bytes"])
    os.utime(landing_dir / "feed.zip", (1_000, 1_000))
    for mtime, route_type in ((1_000, "regular"), (2_000, "brt")):
        (landing_dir / "itinerario.csv").write_text(
            f"servico,tipo_rota\n610,{route_type}\n"
        )
        os.utime(landing_dir / "itinerario.csv", (mtime, mtime))
        store.load(read_zip_files(spark, str(landing_dir.parent)))
        assert rows(store.table("linha").where("id_linha = 'R1'").select("tipo")) == [
            (route_type,)
        ]


def test_reports_invalid_utf8(spark, tmp_path):
    # Deliberately Latin-1. The second file has a literal replacement character, which is valid.
    changes = {
        "stops.txt": small_town.FEED_FILES["stops.txt"].encode("latin-1"),
        "agency.txt": "agency_id,agency_name,agency_url\n1,\N{REPLACEMENT CHARACTER},\n",
    }
    store = FeedStore(spark, tmp_path)
    store.load(create_archives_df(spark, download(1, changes=changes)))
    assert rows(store.unparsable_values()) == [
        ("town", 1, "stops.txt", 1, "stop_name", "M\N{REPLACEMENT CHARACTER}ier")
    ]


def test_open_entries_handles_single_byte_corruption():
    content = build_zip({"stops.txt": "stop_id\nS1\n", "é.txt": "x"})
    for offset in range(len(content)):
        for mask in (0x01, 0x0C, 0xFF):
            corrupted = (
                content[:offset]
                + bytes([content[offset] ^ mask])
                + content[offset + 1 :]
            )
            entries = zip_tasks.open_entries(corrupted, None)
            assert entries is None or all(
                open_entry().read() in (b"stop_id\nS1\n", b"x")
                for open_entry in entries.values()
            )


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_random_records_round_trip_through_archive(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(zip_tasks, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    downloads = []
    expected = []

    def generate_record() -> list[str]:
        field_lengths = rng.choices(range(6), k=rng.randint(1, 4))
        return [
            "".join(rng.choices('a é,"\r\n\\', k=length)) for length in field_lengths
        ]

    for n in range(400):
        header = generate_record()
        records = [generate_record() for _ in range(n % 6)]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        content = build_zip(
            {"stops.txt": buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))}
        )
        downloads.append(download(n, content=content) | {"itinerary_csv": None})
        for line_no, fields in list(enumerate(records, 1)) or [(None, [])]:
            cells = zip(header, fields + [""] * 4)
            expected += [
                (n, "stops.txt", name, line_no, value or None) for name, value in cells
            ]
    assert to_row_multiset(
        read_cells(create_archives_df(spark, *downloads))
    ) == to_row_multiset(expected)


def test_inspect_archives_reports_validation_errors(spark):
    archives_df = create_archives_df(
        spark,
        download(1),
        download(2, content=b"an error page"),
        download(3, changes={"trips.txt": None, "stop_times.txt": "trip_id,stop_id\n"}),
        download(4, changes={"frequencies.txt": None, "fare_rules.txt": None}),
    )
    assert dict(
        rows(inspect_archives(archives_df).select("archive_id", "problem"))
    ) == {
        1: None,
        2: "not an intact ZIP",
        3: "no trips.txt; no stop_sequence in stop_times.txt",
        4: None,
    }


def test_reads_typed_or_raw_files_with_line_numbers(spark):
    fares_csv = 'price,agency_id,fare_id\r\n\r\n4.3,007,NA\r\n"4,30"\r\n'
    changes = {"fare_attributes.txt": fares_csv, "frequencies.txt": None}
    staged = StagedArchives(create_archives_df(spark, download(1, changes=changes)))
    columns = ["line_no", "fare_id", "price", "agency_id"]
    raw_df, typed_df = (
        staged.file("fare_attributes", typed).select(columns) for typed in (False, True)
    )
    assert sorted(rows(raw_df)) == [(1, "NA", "4.3", "007"), (2, None, "4,30", None)]
    assert sorted(rows(typed_df)) == [
        (1, "NA", Decimal("4.30"), 7),
        (2, None, None, None),
    ]
    assert rows(staged.file("frequencies")) == []


def test_line_numbers_are_contiguous_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(zip_tasks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(zip_tasks, "BATCH_BYTES", 50_000)
    row_count = 22_000
    stop_times_csv = "trip_id,stop_id,stop_sequence\n" + "".join(
        f"T,S,{n}\n" for n in range(1, row_count + 1)
    )
    archives_df = create_archives_df(
        spark, download(1, changes={"stop_times.txt": stop_times_csv})
    )
    stop_times_df = (
        StagedArchives(archives_df, ["stop_times"])
        .file("stop_times")
        .select("line_no", "stop_sequence")
    )
    assert sorted(rows(stop_times_df)) == [(n, n) for n in range(1, row_count + 1)]


def test_store_updates_each_feed_independently(spark, town, tmp_path):
    store = FeedStore(spark, tmp_path)
    store.load(
        create_archives_df(
            spark, download(1, "north", day=2), download(2, "south", day=2)
        )
    )
    for table in TABLES:
        assert to_row_multiset(store.network("north")[table]) == to_row_multiset(
            town[table]
        )

    changes = {
        "stop_times.txt": "trip_id,stop_id,stop_sequence\n",
        "fare_attributes.txt": "fare_id,price,agency_id\nF1,free,1\n",
    }
    next_batch_df = create_archives_df(
        spark,
        download(3, "north", day=3, changes=changes),
        download(4, "south", day=1, changes=changes),
        download(5, "south", day=4, content=b"an error page"),
    )
    for step in (
        lambda: store.load(next_batch_df),
        lambda: store.load(next_batch_df),
        store.compact,
    ):
        step()
        counts_df = store.row_counts().select(
            "feed_name", "archive_id", "tarifa", "pontos_de_parada"
        )
        assert sorted(rows(counts_df)) == [("north", 3, 1, 0), ("south", 2, 3, 8)]
    assert store.archives().count() == 5
    assert rows(store.unparsable_values()) == [
        ("north", 3, "fare_attributes.txt", 1, "price", "free")
    ]
    assert to_row_multiset(store.table("tarifa").select("feed_name")) == {
        ("north",): 1,
        ("south",): 3,
    }
    assert rows(lookups.route_itinerary(store.network("south"), "SP10", 0)) == [
        ("Centro", 1)
    ]
    with pytest.raises(KeyError):
        store.network("west")
