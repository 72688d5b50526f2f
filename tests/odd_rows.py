"""Random synthetic input tables with frequent nulls, duplicates, ties and invalid values."""

from __future__ import annotations

import csv
import io
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

from routeloom.model import FEED_FILES
from tests.support import build_zip

NAMES = [
    *(
        "Praça Sé",
        "PRACA SE",
        " praça sé\t",
        unicodedata.normalize("NFD", "Praça Sé"),
        "Praça  Sé",
    ),
    *(
        "Rua A",
        "Rua B",
        "Rua Ab",
        "rua a",
        "Rua 🚏",
        "Rua Ａ",
        "a",
        "",
        " ",
        "%",
        'x"y,\nz',
    ),
    "Longa " * 50,
]
SEARCH_TERMS = [
    "praca s",
    "Praca Sa\n",
    "rua",
    "rua ",
    "ruaa",
    "Rua 🚌",
    "b",
    "_",
    "\r\n",
    "Longa " * 49 + "Lonja",
]
ROUTE_NUMBERS = [
    "1",
    "01",
    "2",
    "SP1",
    "sp1",
    "Sv2",
    "SV9",
    " SV1",
    "SP",
    "",
    "LECD1",
    "lécd2",
    "SPSP1",
]
ROUTE_TYPES = ["regular", "REGULAR", "brt", "brt ", "Frescão", "distrital", ""]
INVALID_TIMES = [
    "",
    "7h30",
    "12:30",
    "08:61:00",
    "-1:00:00",
    "1000:00:00",
    "1:00:00\n",
    "１:00:00",
]
PRICES = [
    Decimal(price) for price in ("0.00", "4.30", "4.35", "15.00", "15.00", "1280.50")
]
AGENCY_IDS = [1, 2, 3, 4, 5, 2**31, -(2**31)]
CSV_NUMBERS = [
    "0",
    "1",
    "1",
    " 1 ",
    "+7",
    "128",
    "-128",
    "2147483648",
    "9" * 30,
    "1.5",
    "x",
    "\t1",
    "",
]
CSV_PRICES = [
    "4.3",
    "4.30",
    " 4.30",
    "15",
    "-0.5",
    "4,30",
    "4.301",
    "123456789",
    ".5",
    "NA",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table. In skewed columns, the first ID gets ~1/3 of rows."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int, skewed: bool = False) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + [f"{prefix}0"] * (
            count // 2 if skewed else 0
        )

    def sample_nullable(pool: list):
        return None if rng.random() < 0.08 else rng.choice(pool)

    def generate_records(size: int, **value_pools: list) -> list[dict]:
        records = [
            {name: sample_nullable(pool) for name, pool in value_pools.items()}
            for _ in range(size)
        ]
        records += rng.choices(records, k=size // 8)
        line_numbers = rng.sample(range(-size, size * 3), len(records))
        return [
            record | {"line_no": line_no}
            for record, line_no in zip(records, line_numbers)
        ]

    times = [
        f"{h}:{m:02d}:{s:02d}"
        for h in (0, 5, 6, 23, 24, 26)
        for m in (0, 20, 59)
        for s in (0, 59)
    ]
    times += [" 05:00:00 ", "005:20:00", "100:00:00", *INVALID_TIMES]
    flags = [0, 0, 1, 1, 200]
    start = datetime(2025, 3, 9, 1, 59, 59, 999999)
    searches = [
        record
        | {
            "search_id": n,
            "kind": kind,
            "searched_at": start + timedelta(minutes=n, microseconds=n % 2),
        }
        for kind, terms, first_id in (
            ("route", ROUTE_NUMBERS + SEARCH_TERMS[:4], 0),
            ("stop", NAMES + SEARCH_TERMS, 1000),
        )
        for n, record in enumerate(
            generate_records(90, term=terms, direction_id=[None, 0, 1, 7]), first_id
        )
    ]
    return {
        "agency": generate_records(
            9, agency_id=AGENCY_IDS[1:], agency_name=NAMES[:4], agency_url=NAMES[-3:]
        ),
        "calendar": generate_records(
            7,
            service_id=make_ids("C", 5),
            monday=flags,
            saturday=flags,
            sunday=[0, 0, 1],
        ),
        "fare_attributes": generate_records(
            9, fare_id=make_ids("F", 6), price=PRICES, agency_id=AGENCY_IDS
        ),
        "routes": generate_records(
            36,
            route_id=make_ids("R", 28),
            agency_id=AGENCY_IDS,
            route_short_name=ROUTE_NUMBERS,
            route_long_name=NAMES,
            route_type=["700", "702"],
            fare_id=make_ids("F", 6),
        ),
        "fare_rules": generate_records(
            45,
            fare_id=[*make_ids("F", 7), "f1"],
            route_id=make_ids("R", 30, skewed=True),
        ),
        "itinerario": generate_records(
            18, servico=ROUTE_NUMBERS, tipo_rota=ROUTE_TYPES
        ),
        "stops": generate_records(
            120,
            stop_id=make_ids("S", 90),
            stop_name=NAMES,
            stop_lat=[
                *(rng.uniform(-0.01, 0.01) for _ in range(20)),
                0.0,
                91.0,
                float("nan"),
            ],
            stop_lon=[*(rng.uniform(-0.01, 0.01) for _ in range(20)), 0.0, -181.0],
            parent_station=[None] * 60 + make_ids("S", 95, skewed=True),
            platform_code=["A", ""],
        ),
        "trips": generate_records(
            80,
            trip_id=make_ids("T", 60),
            route_id=make_ids("R", 24, skewed=True),
            service_id=[*make_ids("C", 6), ""],
            trip_headsign=NAMES,
            direction_id=[0, 0, 1, 1, -200],
        ),
        "frequencies": generate_records(
            110,
            trip_id=make_ids("T", 40, skewed=True) + ["T99"],
            start_time=times,
            end_time=times,
            headway_secs=[-60, 0, 59, 1200, 3600, 9000, 2**31 - 1],
        ),
        "stop_times": generate_records(
            400,
            trip_id=make_ids("T", 64, skewed=True),
            stop_id=make_ids("S", 50, skewed=True) + ["S99"],
            stop_sequence=[*range(-2, 14), 2**31 - 1],
            arrival_time=times,
            departure_time=times,
            shape_dist_traveled=[0.0, 500.0, 4000.0, -1.0, float("nan"), float("inf")],
        ),
        "searches": searches + rng.choices(searches, k=30),
        "feed_archives": [
            _generate_edge_case_archive(rng, archive_id) for archive_id in range(-3, 27)
        ],
    }


def _generate_edge_case_archive(rng: random.Random, archive_id: int) -> dict:
    files = {
        file.file_name: _generate_edge_case_csv(rng, file.required)
        for file in FEED_FILES.values()
    }
    sidecar_file = files.pop("itinerario.csv") if rng.random() < 0.7 else None
    entries = [
        (name, content) for name, content in files.items() if rng.random() < 0.98
    ]
    extra_entries = [
        ("routes.txt", "stale"),
        ("docs/", ""),
        ("../x", "x"),
        ("/x", "x"),
        ("é/stops.txt", ""),
    ]
    extra_entries.append(("itinerario.csv", "servico,tipo_rota\n7,inside\n7,the zip\n"))
    content = build_zip(rng.sample(extra_entries, 2) + entries)
    # Deliberately corrupt downloads: missing, truncated, an error page, and a flipped byte.
    corrupt_payloads = [
        None,
        content[:-30],
        b"<html>503</html>",
        content.replace(b"stop_id", b"stop_iD", 1),
    ]
    return {
        "archive_id": archive_id,
        "feed_name": rng.choice(
            ["north", "north", "North", "a/b=c", "", f"lone {archive_id}"]
        ),
        "fetched_at": datetime(2025, 3, 9, rng.randrange(5), rng.choice([0, 30])),
        "zip_bytes": (
            corrupt_payloads[archive_id // 7] if archive_id % 7 == 0 else content
        ),
        "itinerary_csv": sidecar_file,
    }


def _generate_edge_case_csv(rng: random.Random, columns: dict[str, str]) -> bytes:
    def generate_value(column: str) -> str:
        data_type = columns.get(column, "string")
        if data_type != "string":
            return rng.choice(CSV_PRICES if column == "price" else CSV_NUMBERS)
        if column.endswith("_time"):
            return rng.choice(["5:00:00", " 25:10:59", *INVALID_TIMES])
        is_id = column.endswith("_id") or column in ("servico", "route_short_name")
        return rng.choice(
            ["7", "007", "NA", ""] if is_id else ["same"] * 12 + NAMES[-6:]
        )

    header = [column for column in [*columns, "extra"] if rng.random() < 0.995]
    rng.shuffle(header)
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.randrange(7)):
        record = [generate_value(column) for column in header] + ["beyond the header"]
        writer.writerow(
            record[: len(header) + rng.choice([0, 0, 0, 0, 1, -1, -len(header)])]
        )
    return buffer.getvalue().encode()
