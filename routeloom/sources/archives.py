"""Read downloaded feeds, represented as one DataFrame row per ZIP archive and its sidecar file.

The columns are ``archive_id``, ``feed_name``, ``fetched_at``, ``zip_bytes`` and ``itinerary_csv``.
An archive is *intact* if all its entries pass their checksums, and *usable* if it also has every
required file and column. Python tasks only decompress; Spark parses the records and fields.

Compressed entries are not splittable, so each archive is read by a single task and must fit Spark's
2 GB value limit. Store larger feeds as uncompressed files, which ``csv_feed`` can split.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.functions.columns import filled
from routeloom.functions.csv_text import (
    RECORD_PATTERN,
    unquote_field,
    split_fields,
    split_records,
)
from routeloom.functions.values import parse_values
from routeloom.model import FEED_FILES, Feed
from routeloom.scale.folders import Folder
from routeloom.scale.skew import saturates_cluster, repartition_across_cluster
from routeloom.scale.workspace import release_materialized, materialize_measured, store
from routeloom.sources import zip_tasks

ARCHIVE_METADATA_COLUMNS = ("archive_id", "feed_name", "fetched_at")
SCOPE_COLUMNS = ("feed_name", "archive_id")

_CHUNK_SCHEMA = (
    "archive_id bigint, feed_name string, fetched_at timestamp_ntz, problem string, "
    "file_name string, header array<string>, first_record bigint, text binary"
)
_MANIFEST_SCHEMA = (
    "archive_id bigint, member string, status string, bytes bigint, sha256 string"
)


def read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load every ``*.zip`` under ``folder`` into an archives DataFrame.

    A ZIP's parent folder gives the feed name and may contain its sidecar file. ``fetched_at`` is
    the later of their modification times, and ``archive_id`` hashes both times and the ZIP's path.
    Updating only the sidecar file therefore counts as a new download.
    """

    def read_binary_files(pattern: str) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = reader.option("pathGlobFilter", pattern).load(folder)
        return files_df.withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))

    sidecars_df = read_binary_files(zip_tasks.SIDE_FILE).selectExpr(
        "folder", "content AS itinerary_csv", "modificationTime AS side_time"
    )
    archives_df = read_binary_files("*.zip").join(sidecars_df, "folder", "left")
    mtime_cols = ["modificationTime", "side_time"]
    fetched_at = F.to_utc_timestamp(F.greatest(*mtime_cols), F.current_timezone()).cast(
        "timestamp_ntz"
    )
    return archives_df.select(
        F.shiftrightunsigned(F.xxhash64("path", *mtime_cols), 1).alias("archive_id"),
        F.substring_index("folder", "/", -1).alias("feed_name"),
        fetched_at.alias("fetched_at"),
        F.col("content").alias("zip_bytes"),
        "itinerary_csv",
    )


def unpack_feeds(archives_df: DataFrame, target: str) -> DataFrame:
    """Extract every intact archive, with its sidecar file, to ``<target>/<archive_id>/``.

    Returns the manifest, which is also saved to ``<target>/manifest``. An entry is ``written``, or
    ``rejected`` if its path escapes the folder, conflicts with an earlier file or folder, is
    overwritten by a later entry, or is refused by the file system. A corrupt archive produces one
    ``unreadable`` row. After each run the folders contain exactly the written files: an existing
    folder that differs is moved to ``<target>/_superseded``.
    """
    spark = archives_df.sparkSession
    folder = Folder(spark, target)
    manifest = folder / "manifest"
    task = functools.partial(zip_tasks.write_files, target_uri=folder.escaped_uri)
    contents_df = archives_df.select("archive_id", "zip_bytes", "itinerary_csv")
    if manifest.exists():
        # Removed archives are processed with null bytes, which moves their folders to _superseded.
        previous_df = (
            spark.read.schema(contents_df.schema).parquet(manifest.uri).distinct()
        )
        removed_df = _map_archives(
            previous_df.join(archives_df, "archive_id", "left_anti"),
            task,
            _MANIFEST_SCHEMA,
        )
        removed_df.write.format("noop").mode("append").save()
    return store(_map_archives(contents_df, task, _MANIFEST_SCHEMA), manifest.uri)


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Validate each archive, returning an error message in ``problem`` (null if it is usable)."""
    return _split_into_chunks(archives_df, []).select(
        *ARCHIVE_METADATA_COLUMNS, "problem"
    )


def read_cells(archives_df: DataFrame) -> DataFrame:
    """Unpivot the feed files of intact archives to one row per ``column_name`` and ``record_no``.

    Empty and missing fields have a null ``value``. A file with no records produces one row per
    column, with a null ``record_no``.
    """
    chunks_df = _split_into_chunks(archives_df, FEED_FILES).where(filled("file_name"))
    return (
        _records(chunks_df)
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .select(
            "archive_id",
            "file_name",
            "column_name",
            F.col("line_no").alias("record_no"),
            unquote_field(F.get("fields", "place")).alias("value"),
        )
    )


class StagedArchives:
    """Selected feed files from multiple archives, extracted once into a shared staging table.

    Pass ``verified=True`` to skip checksum validation for archives that were already checked.
    """

    def __init__(
        self,
        archives_df: DataFrame,
        names: Iterable[str] = FEED_FILES,
        verified: bool = False,
    ):
        self._files = {name: FEED_FILES[name] for name in names}
        chunks_df = _split_into_chunks(archives_df, self._files, verify=not verified)
        records_df = _records(chunks_df.withColumn("places", _header_indexes()))
        # All files share the columns field_0, field_1, ..., each in its own schema order.
        fields = (
            unquote_field(F.get("fields", F.get("places", index))).alias(
                f"field_{index}"
            )
            for index in range(max(len(spec.columns) for spec in self._files.values()))
        )
        staged_df = records_df.select(
            *ARCHIVE_METADATA_COLUMNS,
            "problem",
            "line_no",
            "is_utf8",
            *fields,
            "file_name",
        )
        invalid_count = F.count_if(~F.col("is_utf8"))
        self._rows, self._invalid = materialize_measured(
            staged_df, invalid_count, partition_by="file_name"
        )

    def usable(self) -> DataFrame:
        """Return the metadata of archives that passed validation."""
        return self._rows.where("file_name IS NULL AND problem IS NULL").select(
            *ARCHIVE_METADATA_COLUMNS
        )

    def file(self, name: str, typed: bool = True) -> DataFrame:
        """Return one file's records from all intact archives, with a 1-based ``line_no``.

        Missing files produce no records and missing columns are null. If ``typed``, unparseable
        values are also null. If any text was invalid UTF-8, untyped output includes ``is_utf8``,
        which is false for every record in the affected chunks.
        """
        spec = self._files[name]
        fields = (
            f"field_{index} AS {column}" for index, column in enumerate(spec.columns)
        )
        records_df = self._rows.where(
            f"file_name = '{spec.file_name}' AND line_no IS NOT NULL"
        )
        flag_cols = ["is_utf8"] if self._invalid and not typed else []
        raw_df = records_df.selectExpr(*SCOPE_COLUMNS, "line_no", *fields, *flag_cols)
        return raw_df.withColumns(parse_values(spec.columns)) if typed else raw_df

    def feed(self, typed: bool = True) -> Feed:
        """Return all archives as a single feed, with IDs scoped to each archive."""
        return Feed(lambda name: self.file(name, typed), SCOPE_COLUMNS)

    def close(self) -> None:
        """Delete the staging table without waiting for the application to exit."""
        release_materialized(self._rows)


def _split_into_chunks(
    archives_df: DataFrame, names: Iterable[str], verify: bool = True
) -> DataFrame:
    task = functools.partial(
        zip_tasks.split_files,
        wanted=[FEED_FILES[name].file_name for name in names],
        required={
            spec.file_name: list(spec.required)
            for spec in FEED_FILES.values()
            if not spec.optional
        },
        record=RECORD_PATTERN,
        verify=verify,
    )
    return _map_archives(
        archives_df.select(*ARCHIVE_METADATA_COLUMNS, "zip_bytes", "itinerary_csv"),
        task,
        _CHUNK_SCHEMA,
    )


def _map_archives(archives_df: DataFrame, task: Callable, schema_ddl: str) -> DataFrame:
    # Extraction costs far more than a shuffle, so repartition small inputs to use every core.
    if not saturates_cluster(archives_df):
        archives_df = repartition_across_cluster(archives_df, "archive_id")
    schema = StructType.fromDDL(schema_ddl)
    task = functools.partial(task, schema=to_arrow_schema(schema))
    return archives_df.mapInArrow(task, schema)


def _header_indexes() -> Column:
    """Return the 0-based header index of each schema column of a chunk's file, or -1 if missing."""
    pairs = ((spec.file_name, list(spec.columns)) for spec in FEED_FILES.values())
    columns_by_file = F.create_map(*(F.lit(item) for pair in pairs for item in pair))
    schema_cols = F.try_element_at(columns_by_file, "file_name")
    return F.transform(
        schema_cols, lambda column: F.array_position("header", column).cast("int") - 1
    )


def _records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into records with ``fields``. Rows with no records get a null ``line_no``."""
    text = F.col("text").cast("string")
    first_record = F.col("first_record")
    records = split_records(F.make_valid_utf8(text))
    data_records = F.slice(
        records, F.when(first_record == 0, 2).otherwise(1), F.length("text")
    )
    return (
        chunks_df.withColumn("is_utf8", F.is_valid_utf8(text))
        .select("*", F.posexplode_outer(data_records).alias("offset", "record"))
        .withColumn("line_no", F.greatest(first_record, F.lit(1)) + F.col("offset"))
        .withColumn("fields", split_fields(F.col("record")))
    )
