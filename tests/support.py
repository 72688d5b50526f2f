"""Test helpers for building inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from routeloom.sources.parquet import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def build_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Missing columns are null; ``line_no`` defaults to the row number."""
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    numbered_records = [
        {"line_no": line_no, **record} for line_no, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered_records, schema)


def write_tables(folder: Path, **records: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def build_stop_times(
    trip_id: str, stop_ids: Iterable[str], interval_minutes: int = 1
) -> list[dict]:
    """Build ``stop_times`` records for a trip that starts at midnight."""
    return [
        {
            "trip_id": trip_id,
            "stop_id": stop_id,
            "stop_sequence": sequence,
            "departure_time": "{}:{:02d}:00".format(
                *divmod(sequence * interval_minutes, 60)
            ),
        }
        for sequence, stop_id in enumerate(stop_ids)
    ]


def build_zip(
    entries: Mapping[str, str | bytes] | Iterable[tuple[str, str | bytes]],
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in (
            entries.items() if isinstance(entries, Mapping) else entries
        ):
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_row_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    result_rows = rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in result_rows
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.schema.names == expected.columns
        assert to_row_multiset(result) == to_row_multiset(expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
