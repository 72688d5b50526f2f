"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.llm.tables import SCHEMAS

SYLLABLES = {
    "en": "th er on an ing ble tion sh wh ly".split(),
    "de": "sch ein ung keit ü ß pf ver lich tz".split(),
    "es": "ción ñ ado que ll rr os í ez ja".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    key row part amount fingerprint node size start end spans entities parts host declared votes
    number ids position score window token term
""".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Build null, empty, blank and very long texts, null/negative/duplicate ids and duplicate rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, generate_text(904, long_text_words)),
        (905, "x" * 20_000),
        (906, "İ 😀 中文 é \x00 <|endoftext|>"),
        (None, generate_text(907, 30)),
        (None, None),
        (-908, generate_text(908, 30)),
        (909, generate_text(909, 30)),
        (909, generate_text(910, 30)),
        (911, generate_text(911, 30)),
        (911, generate_text(911, 30)),
    ]


def create_df(
    spark: SparkSession,
    records: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns], F.lit("extra"))
    )


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
