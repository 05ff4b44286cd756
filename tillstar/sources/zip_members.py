"""Decompress ZIP members in Python tasks, since Spark has no built-in function for this.

Large members are streamed block by block, so task memory usage does not grow with member size.
"""

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from tillstar.sinks.whole_files import whole_file
from tillstar.sources.record_pieces import BLOCK_BYTES, iter_record_chunks

BATCH_BYTES = 8 << 20
MAX_FILE_NAME_LENGTH = 200
MAX_PATH_LENGTH = 800

# Maximum CSV bytes cached while validating an archive. Members that do not fit are decompressed a second time.
MAX_CACHED_BYTES = 64 << 20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_validated_archive(
    content: bytes, kept_bytes: int = 0
) -> tuple[zipfile.ZipFile | None, dict[zipfile.ZipInfo, bytes]]:
    """Open an archive and verify that every member fully decompresses and matches its checksum.

    Return the archive and a cache of up to `kept_bytes` of its CSV members, or (None, {}) if it is unreadable.
    """
    csv_cache = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as stream:
                if _is_csv(member) and member.file_size <= kept_bytes:
                    csv_cache[member], kept_bytes = (
                        stream.read(member.file_size),
                        kept_bytes - member.file_size,
                    )
                while stream.read(BLOCK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # Corrupt data raises different exceptions depending on the codec. This block does no I/O, so no I/O error is masked.
        return None, {}
    return archive, csv_cache


def csv_pieces(
    content: bytes, piece_bytes: int = BLOCK_BYTES, kept_bytes: int = MAX_CACHED_BYTES
) -> Iterator[tuple]:
    """Yield (starts_member, bytes) chunks of the CSV members, split only at record boundaries.

    An unreadable archive yields a single (None, None).
    """
    archive, csv_cache = open_validated_archive(content, kept_bytes)
    if archive is None:
        yield None, None
        return
    for member in filter(_is_csv, archive.infolist()):
        with (
            io.BytesIO(csv_cache.pop(member))
            if member in csv_cache
            else archive.open(member)
        ) as stream:
            yield from iter_record_chunks(stream.read, piece_bytes)


def _is_csv(member: zipfile.ZipInfo) -> bool:
    return member.filename.lower().endswith(".csv")


def landing_path(name: str, folders: set[str]) -> str:
    """Return a member's extraction path relative to its archive's folder. Safe paths are returned unchanged.

    A path that allows directory traversal, is absolute, exceeds file system length limits or collides with a
    folder in the archive is replaced by a flat file name built from the path's digest and URL-encoded suffix.
    """
    parts = name.split("/")
    is_safe = (
        name not in folders
        and len(name.encode()) <= MAX_PATH_LENGTH
        and not re.search(r"[\\:\x00-\x1f]", name)
        and all(
            part not in ("", ".", "..") and len(part.encode()) <= MAX_FILE_NAME_LENGTH
            for part in parts
        )
    )
    if is_safe:
        return name
    return f"escaped-{hashlib.sha256(name.encode()).hexdigest()}-{quote(name, safe='')[-100:]}"


def extract_files(archive_id: int, content: bytes, landing_uri: str) -> Iterator[tuple]:
    """Extract an archive's files to `landing_uri/archive_id` and yield (name, status, size, sha256) for each."""
    archive, _ = open_validated_archive(content)
    if archive is None:
        yield "", "unreadable", None, None
        return
    fs, landing_root = FileSystem.from_uri(landing_uri)
    members = {
        member.filename: member
        for member in archive.infolist()
        if not member.filename.endswith("/")
    }
    folders = {
        name[: slash.start()] for name in members for slash in re.finditer("/", name)
    }
    for name, member in members.items():
        target_path = f"{landing_root}/{archive_id}/{landing_path(name, folders)}"
        fs.create_dir(target_path.rpartition("/")[0])
        digest, size = hashlib.sha256(), 0
        with archive.open(member) as stream, whole_file(fs, target_path) as output:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
                size += output.write(block)
        yield name, "extracted", size, digest.hexdigest()


def map_archives(
    batches: Iterable[pa.RecordBatch],
    rows_of: Callable[[int, bytes], Iterable[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply `rows_of` to each archive and yield its rows, prefixed with the archive ID, in size-bounded batches."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["content"]
        ):
            for row in rows_of(archive_id, content.as_py()):
                buffered_rows.append((archive_id, *row))
                buffered_bytes += sum(map(sys.getsizeof, row))
                if buffered_bytes >= BATCH_BYTES:
                    yield to_record_batch(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield to_record_batch(buffered_rows)
