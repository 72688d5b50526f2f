"""Store a corpus as bit-packed token ids, in files that support full scans and random access.

A store is a folder. Each ``ids-*.bin`` file holds one range of documents as a sequence of blocks:

    n_docs x (int64 doc_id, uint8 null flag for doc_id, uint32 token count)
    the token ids of those documents, ``bits`` bits each (see ``bit_packing``)

All numbers are little-endian. The Parquet table ``index`` has one row per block, with its file and
byte offset. It is written last, and only the files it references belong to the store, so orphan
files left by failed tasks are harmless.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.arrays import to_binary_array, lengths_to_offsets, chunks
from routeloom.llm.bit_packing import GROUP_SIZE, pack, packed_size, unpack
from routeloom.llm.frames import select_id_and_text, estimate_num_partitions
from routeloom.llm.prefix_sums import partition_offset
from routeloom.llm.tokenizing import SharedTokenizer
from routeloom.scale.folders import Folder
from routeloom.scale.workspace import release_materialized, materialize

BLOCKS_PER_TASK = 64

_DOC_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)
_INDEX_SCHEMA = (
    "part int, file string, offset bigint, bits int, n_docs bigint, n_tokens bigint, "
    "start bigint, first_doc_id bigint, last_doc_id bigint"
)


class TokenStore:
    """Reads and writes the token files in ``folder``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(self, docs: DataFrame, tokenizer_path: str, end_id: int) -> None:
        """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

        Token ids use the minimum bit width for the vocabulary. A null or empty text is stored as
        just ``end_id``, and a very long text gets its own block. Null document ids sort first, ties
        are broken by text hash, and duplicate rows are kept. Empty input creates an empty store.
        Other columns are ignored. Raises ``FileExistsError`` if the folder already holds a store.
        """
        index_dir = self._folder / "index"
        if index_dir.exists():
            raise FileExistsError(f"{self._folder.uri} already holds token files")
        self._folder.create()
        tokenizer = SharedTokenizer(self._spark, tokenizer_path, end_id)
        sort_keys = ["doc_id", "text_hash", "origin"]
        sorted_docs = (
            select_id_and_text(docs)
            .withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(estimate_num_partitions(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        write_fn = functools.partial(
            _write_token_file, self._folder.escaped_uri, tokenizer
        )
        blocks = materialize(sorted_docs.mapInArrow(write_fn, _INDEX_SCHEMA))
        partition_totals = blocks.groupBy("part").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        # Small enough to broadcast: one row per file.
        partition_offsets = F.broadcast(
            partition_totals.select("part", partition_offset("n_tokens").alias("by"))
        )
        index_df = blocks.join(partition_offsets, "part").withColumn(
            "start", F.col("start") + F.col("by")
        )
        index_df.drop("by").write.parquet(index_dir.uri)
        release_materialized(blocks)

    def blocks(self) -> DataFrame:
        """Return the block index. ``start`` is the total token count of all preceding blocks."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            (self._folder / "index").uri
        )

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is encoded as little-endian uint32. ``between`` filters to an inclusive ``doc_id``
        range, and blocks outside that range are not read.
        """
        read_fn = functools.partial(_read_documents, self._folder.escaped_uri)
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        if between is None:
            return self._dealt(F.lit(True)).mapInArrow(read_fn, schema)
        low, high = between
        blocks = self._dealt(
            (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
        )
        return blocks.mapInArrow(read_fn, schema).where(
            F.col("doc_id").between(low, high)
        )

    def ids_at(self, start: int, end: int) -> DataFrame:
        """Read the token ids at positions ``[start, end)``, one (``start``, ``ids``) row per block.

        Only the byte ranges containing those tokens are read.
        """
        overlaps_range = F.least(
            F.col("start") + F.col("n_tokens"), F.lit(end)
        ) > F.greatest("start", F.lit(start))
        read_fn = functools.partial(_read_range, self._folder.escaped_uri, start, end)
        return self._dealt(overlaps_range).mapInArrow(
            read_fn, "start bigint, ids binary"
        )

    def _dealt(self, wanted: Column) -> DataFrame:
        blocks = self.blocks().where(wanted)
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            blocks.count() // BLOCKS_PER_TASK,
        )
        return blocks.repartitionByRange(num_partitions, "start").sortWithinPartitions(
            "start"
        )


def _write_token_file(
    folder: str, tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_iter = chunks(batches, "text")
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    filesystem, root = fs.FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    start = 0
    file_name = f"ids-{partition_id:07d}-{uuid.uuid4().hex}.bin"
    with filesystem.open_output_stream(f"{root}/{file_name}") as file:
        for chunk in itertools.chain([first_chunk], chunk_iter):
            ids, offsets = tokenizer.encode(chunk["text"])
            entries = np.empty(len(chunk), _DOC_ENTRY_DTYPE)
            entries["doc_id"] = chunk["doc_id"].fill_null(0)
            entries["id_is_null"] = chunk["doc_id"].is_null()
            entries["n_tokens"] = np.diff(offsets)
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    "offset": [file.tell()],
                    "bits": pa.array([tokenizer.bits], pa.int32()),
                    "n_docs": [len(chunk)],
                    "n_tokens": [len(ids)],
                    "start": [start],
                    "first_doc_id": pa.array([pc.min(chunk["doc_id"])]),
                    "last_doc_id": pa.array([pc.max(chunk["doc_id"])]),
                }
            )
            file.write(entries.tobytes())
            file.write(pack(ids, tokenizer.bits))
            start += len(ids)


def _iter_blocks_with_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.NativeFile, dict]]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    blocks = (block for batch in batches for block in batch.to_pylist())
    for file_name, file_blocks in itertools.groupby(
        blocks, lambda block: block["file"]
    ):
        with filesystem.open_input_file(f"{root}/{file_name}") as file:
            yield from ((file, block) for block in file_blocks)


def _read_ids(file: pa.NativeFile, block: dict, start: int, end: int) -> np.ndarray:
    """Read the token ids at block-relative positions ``[start, end)``."""
    group_index, index_in_group = divmod(start, GROUP_SIZE)
    offset = (
        block["offset"]
        + block["n_docs"] * _DOC_ENTRY_DTYPE.itemsize
        + group_index * block["bits"]
    )
    num_bytes = packed_size(index_in_group + end - start, block["bits"])
    data = file.read_at(num_bytes, offset)
    if len(data) < num_bytes:
        raise OSError(f"{block['file']} is cut off")
    return unpack(data, block["bits"])[index_in_group : index_in_group + end - start]


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, block in _iter_blocks_with_files(folder, batches):
        ids = _read_ids(file, block, 0, block["n_tokens"])
        header = file.read_at(
            block["n_docs"] * _DOC_ENTRY_DTYPE.itemsize, block["offset"]
        )
        entries = np.frombuffer(header, _DOC_ENTRY_DTYPE)
        offsets = lengths_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                ),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _read_range(
    folder: str, start: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file, block in _iter_blocks_with_files(folder, batches):
        relative_start = max(start - block["start"], 0)
        ids = _read_ids(
            file, block, relative_start, min(end - block["start"], block["n_tokens"])
        )
        yield pa.record_batch(
            {"start": [block["start"] + relative_start], "ids": [ids.tobytes()]}
        )
