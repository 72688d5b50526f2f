"""Read an uncompressed feed from CSV files in a folder or from byte chunks in a table.

Files are split across tasks by line, but a line alone does not show whether it starts a record or
continues a quoted field. So the ending quote state of each line, and of each segment of lines, is
computed for both starting states: outside and inside quotes. Composing these transitions in order
gives the actual starting state of every segment.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide
from routeloom.functions.csv_text import ends_inside_quotes, unquote_field, split_fields
from routeloom.functions.values import parse_value
from routeloom.model import FEED_FILES, Feed
from routeloom.scale.batches import union_all
from routeloom.scale.folders import Folder
from routeloom.scale.ordered import with_prefix_sum
from routeloom.scale.skew import repartition_by_row_count, repartition_across_cluster
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

LINES_PER_STRETCH = 100_000
PIECES_PER_BLOCK = 100_000

_FILE_NAMES = [spec.file_name for spec in FEED_FILES.values()]

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def read_feed(spark: SparkSession, folder: str, typed: bool = True) -> Feed:
    """Read the ten feed files in ``folder``; see ``CsvFiles.feed``."""
    return CsvFiles.in_folder(spark, folder).feed(typed)


class CsvFiles:
    """The numbered records of a feed's files, materialized in the checkpoint folder.

    ``lines_df`` has the columns ``file_name``, ``text``, ``stretch`` (segment ID) and ``place``
    (line position). The last two increase monotonically within a file.
    """

    def __init__(self, lines_df: DataFrame):
        lines_df = _with_quote_transitions(lines_df)
        start_states_df, line_count = materialize_measured(
            _compute_segment_start_states(lines_df), F.sum("line_count")
        )
        self._lines, self._invalid = materialize_measured(
            _mark_record_boundaries(
                lines_df, start_states_df.drop("line_count"), line_count or 0
            ),
            F.count_if(~F.col("is_utf8")),
            partition_by="file_name",
        )
        release_materialized(start_states_df)
        record_offset = (
            F.sum("begun").over(_across_segments_window()) - F.col("begun")
        ).alias("earlier")
        self._offsets, last_header_segment = materialize_measured(
            self._lines.where("ends_stretch").select(
                "file_name", "stretch", record_offset
            ),
            F.max(F.when(F.col("earlier") == 0, F.col("stretch"))),
        )
        fragments_df = self._numbered(self._lines.where("is_piece"))
        self._joined = materialize(
            _merge_multiline_records(fragments_df), partition_by="file_name"
        )
        # Unlike a filter on ``line_no``, this one is pushed down and skips the rest of each file.
        leading_lines_df = self._lines.where(
            (F.col("stretch") <= last_header_segment) & (F.col("begun") == 1)
        )
        headers_df = (
            self._records(leading_lines_df)
            .where(F.col("line_no") == 0)
            .select("file_name", "text")
        )
        self._headers = {
            name: next(csv.reader([text])) for name, text in headers_df.collect()
        }

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> CsvFiles:
        existing_files = [
            name for name in _FILE_NAMES if Folder(spark, f"{folder}/{name}").exists()
        ]
        if not existing_files:
            raise ValueError(f"{folder} holds no feed files")
        return cls(
            union_all(_read_file_lines(spark, folder, name) for name in existing_files)
        )

    @classmethod
    def from_pieces(cls, chunks_df: DataFrame) -> CsvFiles:
        """Load files from chunks (``file_name``, ``piece_no``, ``content``) split at any byte."""
        return cls(
            _split_chunks_into_lines(
                chunks_df.where(F.col("file_name").isin(_FILE_NAMES))
            )
        )

    def feed(self, typed: bool = True) -> Feed:
        """Return the feed, with columns resolved by header name and a 1-based record ``line_no``.

        Only empty fields are read as null, so ``007`` and ``NA`` stay strings. Missing optional
        files are empty and missing optional columns are null. If ``typed``, unparseable values are
        also null. If any record was invalid UTF-8, untyped output includes ``is_utf8``. A missing
        required file or column raises when the file is first accessed.
        """
        return Feed(lambda name: self._file(name, typed))

    def close(self) -> None:
        """Delete the materialized tables without waiting for the application to exit."""
        release_materialized(self._lines, self._offsets, self._joined)

    def _file(self, name: str, typed: bool) -> DataFrame:
        spec = FEED_FILES[name]
        header = self._headers.get(spec.file_name, [])
        missing = [column for column in spec.required if column not in header]
        if missing and not spec.optional:
            raise ValueError(
                f"{spec.file_name} is missing or lacks {', '.join(missing)}"
            )

        def parse_column(column: str, data_type: str) -> Column:
            field = F.get("fields", header.index(column) if column in header else -1)
            return parse_value(
                unquote_field(field), data_type if typed else "string"
            ).alias(column)

        is_data_record = (F.col("file_name") == spec.file_name) & (F.col("line_no") > 0)
        records_df = self._records(self._lines).where(is_data_record)
        # Exploding a single-element array stops filters from re-splitting the record per column.
        return records_df.withColumn(
            "fields", F.explode(F.array(split_fields(F.col("text"))))
        ).select(
            "line_no",
            *(
                parse_column(column, data_type)
                for column, data_type in spec.columns.items()
            ),
            *(["is_utf8"] if self._invalid and not typed else []),
        )

    def _records(self, lines_df: DataFrame) -> DataFrame:
        """Union the single-line records in ``lines_df`` with all merged multiline records."""
        single_line_df = self._numbered(lines_df.where(~F.col("is_piece")))
        return self._joined.union(single_line_df.select(self._joined.columns))

    def _numbered(self, lines_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per segment.
        joined_df = lines_df.join(F.broadcast(self._offsets), ["file_name", "stretch"])
        return joined_df.withColumn("line_no", F.col("earlier") + F.col("begun") - 1)


def _read_file_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    start = F.col("_metadata.file_block_start")
    lines_df = spark.read.text(f"{folder}/{name}", lineSep="\n").select(
        F.lit(name).alias("file_name"),
        start.alias("stretch"),
        # A split has no more lines than bytes, so this increases monotonically across the file.
        (
            start + F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        ).alias("place"),
        F.col("value").alias("text"),
    )
    if len(lines_df.inputFiles()) > 1:
        raise ValueError(
            f"{folder}/{name} is a folder of files, whose records have no order"
        )
    return lines_df


def _split_chunks_into_lines(chunks_df: DataFrame) -> DataFrame:
    """Split chunks into numbered lines, merging lines that span chunk boundaries."""
    # Latin-1 maps each byte to one character, so a split inside a UTF-8 character loses no data.
    parts = F.split(F.decode("content", "ISO-8859-1"), "\n")
    newline_counts_df = chunks_df.select(
        "file_name",
        "piece_no",
        integer_divide("piece_no", PIECES_PER_BLOCK).alias("block"),
        (F.size(parts) - 1).alias("breaks"),
    )
    newline_counts_df = with_prefix_sum(
        newline_counts_df, ["file_name"], ["block"], ["piece_no"], F.col("breaks")
    )
    numbered_df = materialize(
        repartition_across_cluster(chunks_df, "file_name", "piece_no")
        .join(newline_counts_df, ["file_name", "piece_no"])
        .select("*", F.posexplode(parts).alias("step", "text"))
        .select(
            "file_name",
            (F.col("total_before") + F.col("step")).alias("place"),
            "text",
            F.when(F.col("step").isin(0, F.col("breaks")), F.col("piece_no")).alias(
                "cut_in"
            ),
        )
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("cut_in", "text")))["text"]
    fragments_by_line = numbered_df.where("cut_in IS NOT NULL").groupBy(
        "file_name", "place"
    )
    lines_df = numbered_df.where("cut_in IS NULL").drop("cut_in")
    lines_df = lines_df.union(fragments_by_line.agg(F.array_join(sorted_fragments, "")))
    without_bom = F.when(
        F.col("place") == 0, F.regexp_replace("text", r"\A\xEF\xBB\xBF", "")
    )
    return lines_df.withColumns(
        {
            "text": F.encode(without_bom.otherwise(F.col("text")), "ISO-8859-1").cast(
                "string"
            ),
            "stretch": integer_divide("place", LINES_PER_STRETCH),
        }
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add ``if_outside`` and ``if_inside``: whether a line ends in quotes from each start state."""
    text = F.col("text")
    return lines_df.withColumns(
        {
            "if_outside": ends_inside_quotes(text, False),
            "if_inside": ends_inside_quotes(text, True),
        }
    )


def _compute_segment_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each segment's ``line_count`` and whether it starts inside quotes (``start``)."""
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    end_states = {
        name: _resolve_quote_state(
            _within_segment_window(), F.lit(start), Window.unboundedFollowing
        )
        for name, start in (("if_outside", False), ("if_inside", True))
    }
    # Most lines leave the quote state unchanged, so collapse them into one row per segment.
    change_position = F.when(if_outside | ~if_inside, F.col("place")).alias("place")
    start = _resolve_quote_state(_across_segments_window(), F.lit(False)).alias("start")
    return (
        lines_df.groupBy("file_name", "stretch", change_position, if_outside, if_inside)
        .count()
        .withColumns(end_states)
        .groupBy("file_name", "stretch", *end_states)
        .agg(F.sum("count").alias("line_count"))
        .select("file_name", "stretch", "line_count", start)
    )


def _mark_record_boundaries(
    lines_df: DataFrame, start_states_df: DataFrame, line_count: int
) -> DataFrame:
    """Annotate lines with record and segment boundaries.

    ``begun`` is the running count of records started in the segment, ``is_piece`` flags fragments
    of multiline records, and ``ends_stretch`` flags the last line of the segment.
    """
    text = F.col("text")
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    window = _within_segment_window()
    starts_in_quotes = F.col("inside")
    ends_in_quotes = F.when(starts_in_quotes, if_inside).otherwise(if_outside)
    records_started = F.count_if(~starts_in_quotes).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_text = F.make_valid_utf8(text)
    without_cr = F.when(
        ~ends_in_quotes & text.endswith("\r"),
        F.left(valid_text, F.length(valid_text) - 1),
    )
    return (
        repartition_by_row_count(lines_df, line_count, "file_name", "stretch")
        # Safe to broadcast: one row per segment.
        .join(F.broadcast(start_states_df), ["file_name", "stretch"])
        .withColumn("inside", _resolve_quote_state(window, F.col("start")))
        .where(starts_in_quotes | ~text.isin("", "\r"))
        .select(
            "stretch",
            "place",
            without_cr.otherwise(valid_text).alias("text"),
            F.is_valid_utf8(text).alias("is_utf8"),
            (starts_in_quotes | ends_in_quotes).alias("is_piece"),
            records_started.alias("begun"),
            F.lead("place").over(window).isNull().alias("ends_stretch"),
            "file_name",
        )
    )


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that were split on newlines inside quoted fields."""
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return fragments_df.groupBy("file_name", "line_no").agg(
        F.array_join(sorted_fragments, "\n").alias("text"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )


def _within_segment_window() -> WindowSpec:
    return Window.partitionBy("file_name", "stretch").orderBy("place")


def _across_segments_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("stretch")


def _resolve_quote_state(
    window: WindowSpec, start: Column, frame_end: int = -1
) -> Column:
    """Return whether the parser is inside quotes after the window's rows up to ``frame_end``.

    Each row preserves the state, toggles it, or resets it to a fixed value. The result therefore
    depends only on the last reset (or ``start``) and the parity of the toggles since then.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")

    def has_odd_toggles(end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return F.count_if(if_outside & ~if_inside).over(frame) % 2 == 1

    reset_state = F.when(if_outside == if_inside, if_outside != has_odd_toggles(0))
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return F.coalesce(
        F.last(reset_state, ignorenulls=True).over(frame), start
    ) != has_odd_toggles(frame_end)
