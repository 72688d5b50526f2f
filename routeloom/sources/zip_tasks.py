"""Executor-side archive processing: verify a ZIP, split its CSV files and extract its entries.

Spark has no reader for ZIP bytes, so this is the only code here that runs in Python on executors.
It imports nothing else from the package and is pickled by value, so executors do not need the
package installed. Entries are streamed, so memory use scales with the compressed size rather than
the extracted size.
"""

from __future__ import annotations

import codecs
import contextlib
import csv
import functools
import hashlib
import io
import itertools
import lzma
import posixpath
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIDE_FILE = "itinerario.csv"
CORRUPT_ZIP_MESSAGE = "not an intact ZIP"

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

# A corrupt ZIP can raise any of these, depending on which bytes are damaged.
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Entries = dict[str, Callable[[], BinaryIO]]


def open_entries(
    zip_bytes: bytes | None, side_file: bytes | None, verify: bool = True
) -> Entries | None:
    """Map each file name to an opener for its last entry, in archive order; None if corrupt."""
    entries: Entries = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        for entry in archive.infolist():
            if verify:
                with archive.open(entry) as content:
                    while content.read(BLOCK_BYTES):
                        pass
            if not entry.orig_filename.endswith("/"):
                entries.pop(entry.orig_filename, None)
                entries[entry.orig_filename] = functools.partial(archive.open, entry)
    except _CORRUPT_ZIP_ERRORS:
        return None
    if side_file is not None:
        entries.pop(SIDE_FILE, None)
        entries[SIDE_FILE] = functools.partial(io.BytesIO, side_file)
    return entries


def split_files(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    wanted: Sequence[str],
    required: Mapping[str, Sequence[str]],
    record: str,
    verify: bool = True,
) -> Iterator[pa.RecordBatch]:
    """For each archive, emit a row with its ``problem``, then the ``wanted`` files as text blocks.

    Blocks end on record boundaries, as matched by the ``record`` regex. Spark splits them further.
    """
    rows = []
    buffered_bytes = 0
    pattern = re.compile(record.encode())
    for archive in _iter_archives(batches):
        side_file = archive.pop("itinerary_csv")
        entries = open_entries(archive.pop("zip_bytes"), side_file, verify)
        status_rows = [{"problem": _validate_entries(entries, required)}]
        # The side file is downloaded separately. A ZIP entry with the same name is not a fallback.
        available = set(entries or ()) - ({SIDE_FILE} if side_file is None else set())
        blocks = (
            _iter_csv_blocks(name, entries[name], pattern)
            for name in wanted
            if name in available
        )
        for fields in itertools.chain(status_rows, *blocks):
            rows.append(archive | fields)
            buffered_bytes += sys.getsizeof(rows[-1]) + len(fields.get("text", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, target_uri: str
) -> Iterator[pa.RecordBatch]:
    """Extract each archive to ``<target>/<archive_id>/`` via staging, and yield its manifest."""
    filesystem, target = fs.FileSystem.from_uri(target_uri)
    for archive in _iter_archives(batches):
        entries = open_entries(archive["zip_bytes"], archive["itinerary_csv"])
        attempt_id = f"{archive['archive_id']}-{uuid.uuid4().hex}"
        output_dir = f"{target}/{archive['archive_id']}"
        staging_dir = f"{target}/_partial/{attempt_id}"
        manifest = _extract_entries(filesystem, entries or {}, staging_dir)
        if _matches_manifest(filesystem, output_dir, manifest):
            filesystem.delete_dir(staging_dir)
        else:
            _move_folder(filesystem, output_dir, f"{target}/_superseded/{attempt_id}")
            _move_folder(filesystem, staging_dir, output_dir)
        by_name = {row["member"]: row for row in manifest.values()}
        rows = [
            by_name.get(name, {"member": name, "status": "rejected"})
            for name in entries or ()
        ]
        rows += [{"status": "unreadable"}] if entries is None else []
        archive_key = {"archive_id": archive["archive_id"]}
        yield pa.RecordBatch.from_pylist([archive_key | row for row in rows], schema)


def _iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _read_header(opener: Callable[[], BinaryIO]) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(
        opener(), encoding="utf-8-sig", errors="replace", newline=""
    ) as text:
        return next(filter(None, csv.reader(text)), [])


def _validate_entries(
    entries: Entries | None, required: Mapping[str, Sequence[str]]
) -> str | None:
    if entries is None:
        return CORRUPT_ZIP_MESSAGE
    errors = []
    for name, columns in required.items():
        if name not in entries:
            errors.append(f"no {name}")
            continue
        header = _read_header(entries[name])
        errors += [
            f"no {column} in {name}" for column in columns if column not in header
        ]
    return "; ".join(errors) or None


def _iter_csv_blocks(
    name: str, opener: Callable[[], BinaryIO], record: re.Pattern
) -> Iterator[dict]:
    """Yield at least one block. The header (record 0) gets its own only if no data follows it."""
    metadata = {"file_name": name, "header": _read_header(opener)}
    first_record = 0
    with opener() as content:
        text = content.read(BLOCK_BYTES).removeprefix(codecs.BOM_UTF8)
        while next_chunk := content.read(max(BLOCK_BYTES, len(text))):
            # The last record may be incomplete, so carry it over to the next block.
            if len(records := record.findall(text)) > (1 if first_record else 2):
                split_offset = text.rindex(records[-1])
                yield metadata | {
                    "first_record": first_record,
                    "text": text[:split_offset],
                }
                text, first_record = (
                    text[split_offset:],
                    first_record + len(records) - 1,
                )
            text += next_chunk
    yield metadata | {"first_record": first_record, "text": text}


def _extract_entries(
    filesystem: fs.FileSystem, entries: Entries, folder: str
) -> dict[str, dict]:
    """Extract the entries in order into a new directory and return manifest rows keyed by path."""
    filesystem.create_dir(folder)
    manifest, created_dirs = {}, {"."}
    for name, opener in entries.items():
        if name.startswith("/") or ".." in name.split("/"):
            continue
        *parents, path = itertools.accumulate(
            posixpath.normpath(name).split("/"), posixpath.join
        )
        if path in created_dirs or not manifest.keys().isdisjoint(parents):
            continue
        if output := _try_create_file(filesystem, folder, path):
            with opener() as content, output:
                file_stats = _copy_with_checksum(content, output.write)
            manifest[path] = {"member": name, "status": "written", **file_stats}
            created_dirs.update(parents)
    return manifest


def _try_create_file(
    filesystem: fs.FileSystem, folder: str, path: str
) -> pa.NativeFile | None:
    """Open a new file for writing, or return None if the filesystem rejects its name."""
    if "/" not in path:
        with contextlib.suppress(OSError, ValueError):
            return _open_output_stream(filesystem, f"{folder}/{path}")
    return (
        _open_output_stream(filesystem, f"{folder}/{path}")
        if _is_path_accepted(filesystem, folder, path)
        else None
    )


def _is_path_accepted(filesystem: fs.FileSystem, folder: str, path: str) -> bool:
    """Probe a path in a sibling directory, so a rejection leaves no empty directories in ``folder``.

    A path is rejected only if it fails twice while a plain name succeeds. Other failures propagate.
    """
    probe_dir = f"{folder}~"
    try:
        for _ in range(2):
            with contextlib.suppress(OSError, ValueError), _open_output_stream(
                filesystem, f"{probe_dir}/{path}"
            ):
                return True
            _open_output_stream(filesystem, f"{probe_dir}/{uuid.uuid4().hex}").close()
        return False
    finally:
        filesystem.delete_dir(probe_dir)


def _open_output_stream(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def _copy_with_checksum(content: BinaryIO, write: Callable[[bytes], int]) -> dict:
    digest, size = hashlib.sha256(), 0
    while block := content.read(BLOCK_BYTES):
        size += write(block)
        digest.update(block)
    return {"bytes": size, "sha256": digest.hexdigest()}


def _list_files(filesystem: fs.FileSystem, folder: str) -> set[str]:
    listing = filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return {info.path.removeprefix(f"{folder}/") for info in listing if info.is_file}


def _matches_manifest(
    filesystem: fs.FileSystem, folder: str, manifest: Mapping[str, dict]
) -> bool:
    def checksum_matches(path: str) -> bool:
        with filesystem.open_input_stream(
            f"{folder}/{path}", compression=None
        ) as content:
            return (
                _copy_with_checksum(content, len)["sha256"] == manifest[path]["sha256"]
            )

    return _list_files(filesystem, folder) == manifest.keys() and all(
        map(checksum_matches, manifest)
    )


def _move_folder(filesystem: fs.FileSystem, source: str, destination: str) -> None:
    if filesystem.get_file_info(source).type == fs.FileType.NotFound:
        return
    filesystem.create_dir(posixpath.dirname(destination))
    try:
        filesystem.move(source, destination)
    except (OSError, NotImplementedError):
        # Object stores cannot move directories, so move each file individually.
        for path in _list_files(filesystem, source):
            filesystem.move(f"{source}/{path}", f"{destination}/{path}")
