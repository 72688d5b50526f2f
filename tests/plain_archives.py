"""Unoptimized pure-Python reference implementations of the archive jobs."""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from routeloom.model import FEED_FILES

CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')
PRICE_PATTERN = re.compile(r" *[+-]?[0-9]{1,8}(\.[0-9]{1,2})? *")
TIME_PATTERN = re.compile(r" *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *")
INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
INTEGER_LIMITS = {
    "agency_id": 2**31,
    "stop_sequence": 2**31,
    "monday": 128,
    "sunday": 128,
    "direction_id": 128,
}


def parse_csv(content: bytes) -> list[list[str]]:
    rows, row = [], []
    for match in CSV_FIELD_PATTERN.finditer(content.decode("utf-8-sig")):
        quoted, unquoted, terminator = match.groups()
        if not row and unquoted == "" and terminator != ",":
            continue
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if terminator != ",":
            rows.append(row)
            row = []
    return rows


@dataclass
class Archive:
    id: int
    feed: str
    fetched_at: datetime
    entries: dict[str, bytes] | None
    side_file: bytes | None

    def lines(self, file_name: str) -> list[list[str]]:
        content = (
            self.side_file
            if file_name == "itinerario.csv"
            else self.entries.get(file_name)
        )
        return parse_csv(content or b"") or [[]]

    def header(self, file_name: str) -> list[str]:
        return self.lines(file_name)[0]

    def records(self, file_name: str) -> list[dict]:
        header, *rows = self.lines(file_name)
        return [
            {
                name: value or None
                for name, value in zip(header, row + [""] * len(header))
            }
            for row in rows
        ]

    def first_by(self, file_name: str, key: str) -> dict[str, dict]:
        return {
            record[key]: record
            for record in reversed(self.records(file_name))
            if record[key]
        }

    @property
    def usable(self) -> bool:
        return self.entries is not None and all(
            file.optional or set(file.required) <= set(self.header(file.file_name))
            for file in FEED_FILES.values()
        )

    def table_sizes(self) -> dict[str, int]:
        def group_by_key(file_name: str, key: str) -> dict[str, list[dict]]:
            groups = defaultdict(list)
            for record in self.records(file_name):
                if record.get(key) is not None:
                    groups[record[key]].append(record)
            return groups

        fare_rules = group_by_key("fare_rules.txt", "route_id")
        frequencies = group_by_key("frequencies.txt", "trip_id")
        itineraries = group_by_key("itinerario.csv", "servico")
        return {
            "consorcio": len(self.records("agency.txt")),
            "escala": len(self.records("calendar.txt")),
            "pontos_de_onibus": len(self.records("stops.txt")),
            "tarifa": len(self.records("fare_attributes.txt")),
            "tarifa_consorcio": len(self.records("fare_attributes.txt")),
            "linha": sum(
                max(1, len(fare_rules[route["route_id"]]))
                * max(
                    1,
                    len(
                        {
                            itinerary.get("tipo_rota")
                            for itinerary in itineraries[route["route_short_name"]]
                        }
                    ),
                )
                for route in self.records("routes.txt")
            ),
            "viagem": sum(
                max(1, len(frequencies[trip["trip_id"]]))
                for trip in self.records("trips.txt")
            ),
            "pontos_de_parada": len(
                {
                    (stop_time["trip_id"], stop_time["stop_id"])
                    for stop_time in self.records("stop_times.txt")
                }
            ),
        }


def read(data_dir: str) -> list[Archive]:
    archives = []
    for row in pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist():
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["zip_bytes"] or b""))
            entries = {
                e.filename: zip_file.read(e)
                for e in zip_file.infolist()
                if not e.is_dir()
            }
            if row["itinerary_csv"] is not None:
                entries["itinerario.csv"] = row["itinerary_csv"]
        except zipfile.BadZipFile:
            entries = None
        metadata = row["archive_id"], row["feed_name"], row["fetched_at"]
        archives.append(Archive(*metadata, entries, row["itinerary_csv"]))
    return sorted(archives, key=lambda archive: (archive.fetched_at, archive.id))


def group_versions_by_feed(archives: list[Archive]) -> dict[str, list[Archive]]:
    by_feed = defaultdict(list)
    for archive in archives:
        if archive.usable:
            by_feed[archive.feed].append(archive)
    return by_feed


def columns(archives: list[Archive]):
    for archive, file in itertools.product(archives, FEED_FILES.values()):
        if archive.entries is not None:
            records = archive.records(file.file_name)
            for name in archive.header(file.file_name):
                yield (archive.id, file.file_name, name), [
                    record[name] for record in records
                ]


def manifest(archives: list[Archive]):
    for archive in archives:
        if archive.entries is None:
            yield archive.id, None, "unreadable", None, None
        for name, content in (archive.entries or {}).items():
            if name.startswith("/") or ".." in name.split("/"):
                yield archive.id, name, "rejected", None, None
            else:
                yield archive.id, name, "written", len(content), hashlib.sha256(
                    content
                ).hexdigest()


def compute_column_profiles(archives: list[Archive]):
    for column_key, values in columns(archives):
        non_null = [value for value in values if value is not None]
        yield *column_key, len(values), len(non_null), len(set(non_null)), max(
            non_null, default=None
        )


def find_type_errors(archives: list[Archive]):
    def is_valid_value(column: str, text: str) -> bool:
        if column in INTEGER_LIMITS:
            return (
                bool(INTEGER_PATTERN.fullmatch(text))
                and -INTEGER_LIMITS[column] <= int(text) < INTEGER_LIMITS[column]
            )
        pattern = {
            "price": PRICE_PATTERN,
            "start_time": TIME_PATTERN,
            "end_time": TIME_PATTERN,
        }.get(column)
        return bool(pattern.fullmatch(text)) if pattern else len(text) <= 255

    for column_key, values in columns(archives):
        invalid_lines = [
            line_no
            for line_no, text in enumerate(values, 1)
            if text and not is_valid_value(column_key[2], text)
        ]
        if invalid_lines:
            yield *column_key, len(invalid_lines), invalid_lines[0]


def compute_loaded_row_counts(archives: list[Archive]):
    for feed, (*_, latest) in group_versions_by_feed(archives).items():
        for table, row_count in latest.table_sizes().items():
            yield feed, table, latest.id, row_count


def compute_feed_states(archives: list[Archive]):
    usable_versions = group_versions_by_feed(archives)
    for feed in {archive.feed for archive in archives}:
        download_count = sum(archive.feed == feed for archive in archives)
        state = [None] * 4
        for latest in usable_versions[feed][-1:]:
            row_counts = latest.table_sizes()
            stop_table_counts = (
                row_counts["pontos_de_onibus"],
                row_counts["pontos_de_parada"],
            )
            state = latest.id, latest.fetched_at, *stop_table_counts
        yield feed, download_count, download_count - len(usable_versions[feed]), *state


def compute_route_changes(archives: list[Archive]):
    tracked_columns = [
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "agency_id",
    ]
    for feed, history in group_versions_by_feed(archives).items():
        for previous, current in itertools.pairwise(history):
            old, new = (
                version.first_by("routes.txt", "route_id")
                for version in (previous, current)
            )
            for route_id in old.keys() | new.keys():
                if route_id in old and route_id in new:
                    change_type = (
                        any(
                            old[route_id][c] != new[route_id][c]
                            for c in tracked_columns
                        )
                        and "changed"
                    )
                else:
                    change_type = "added" if route_id in new else "removed"
                if change_type:
                    names = (
                        snapshot.get(route_id, {}).get("route_long_name")
                        for snapshot in (old, new)
                    )
                    yield feed, current.id, previous.id, route_id, change_type, *names


def compute_fare_periods(archives: list[Archive]):
    for feed, history in group_versions_by_feed(archives).items():
        open_periods = {}
        for version in history:
            prices = {
                fare_id: (
                    Decimal(record["price"])
                    if PRICE_PATTERN.fullmatch(record["price"] or "")
                    else None
                )
                for fare_id, record in version.first_by(
                    "fare_attributes.txt", "fare_id"
                ).items()
            }
            for fare_id, (_, price, _) in list(open_periods.items()):
                if fare_id not in prices or prices[fare_id] != price:
                    yield feed, fare_id, *open_periods.pop(fare_id), version.fetched_at
            for fare_id, price in prices.items():
                open_periods.setdefault(
                    fare_id, (version.id, price, version.fetched_at)
                )
        for fare_id, period in open_periods.items():
            yield feed, fare_id, *period, None


def stop_registry(archives: list[Archive]):
    for feed, history in group_versions_by_feed(archives).items():
        history_by_stop = defaultdict(list)
        for version in history:
            for stop_id, record in version.first_by("stops.txt", "stop_id").items():
                history_by_stop[stop_id].append((version, record))
        for stop_id, stop_history in history_by_stop.items():
            (first, _), (last, record) = stop_history[0], stop_history[-1]
            attributes = record["stop_name"], record["parent_station"]
            yield feed, stop_id, *attributes, first.fetched_at, last.fetched_at, last is history[
                -1
            ]


def parse_value(text: str | None, data_type: str) -> str | int | Decimal | None:
    if text is None or data_type == "string":
        return text
    if data_type.startswith("decimal"):
        return Decimal(text) if PRICE_PATTERN.fullmatch(text) else None
    limit = 2 ** {"int": 31, "bigint": 63}[data_type]
    return (
        int(text)
        if INTEGER_PATTERN.fullmatch(text) and -limit <= int(text) < limit
        else None
    )


def bad_values(archive: Archive):
    for file in FEED_FILES.values():
        for line_no, record in enumerate(archive.records(file.file_name), 1):
            for column, data_type in file.required.items():
                text = record.get(column)
                is_time = column.endswith("_time")
                if (
                    text
                    and (
                        TIME_PATTERN.fullmatch(text)
                        if is_time
                        else parse_value(text, data_type)
                    )
                    is None
                ):
                    yield file.file_name, line_no, column, text, (
                        "00:00" if is_time else None
                    )


def unparsable_values(archives: list[Archive]):
    for feed, (*_, latest) in group_versions_by_feed(archives).items():
        yield from (
            (feed, latest.id, *parse_error) for parse_error in bad_values(latest)
        )
