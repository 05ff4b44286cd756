"""Split CSV bytes into chunks at record boundaries. This part of the CSV reader runs in Python tasks.

Whether a line break ends a record depends on all preceding quotes. To read a large file in parallel, each task first
reports its span's final quote state for both possible initial states. These results are then chained in order.
"""

import io
import re
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from tillstar.functions.csv_text import BYTE_ORDER_MARK, RECORD_PATTERN

BLOCK_BYTES = 1 << 20

_COMPLETE_RECORDS_PATTERN = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)*+".encode())
_TAIL_BYTES = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SplitPoint(NamedTuple):
    """A byte offset in a file, and whether the first line starting at or after it begins inside a quoted cell."""

    position: int
    in_quotes: bool


def iter_record_chunks(
    read: Callable[[int], bytes], chunk_bytes: int, is_file_start: bool = True
) -> Iterator[tuple]:
    """Yield (is_file_start, bytes) chunks of all data from `read`, split only at record boundaries."""
    bom = BYTE_ORDER_MARK.encode() if is_file_start else b""
    buffer = read(len(bom)).removeprefix(bom)
    while block := read(max(chunk_bytes, len(buffer))):
        buffer += block
        end = _complete_records_length(buffer) if len(buffer) >= chunk_bytes else 0
        if buffer[:end].strip(b"\r\n"):
            yield is_file_start, buffer[:end]
            buffer, is_file_start = buffer[end:], False
    yield is_file_start, buffer


def scan_span_quote_states(
    files: FileSystem, path: str, start: int, end: int
) -> tuple[bool, bool]:
    """Return the final quote state of the lines starting in [start, end), for unquoted and quoted initial states.

    The two states usually converge at the first quoted cell, so scanning the span's tail is normally enough.
    """
    with io.BufferedReader(files.open_input_file(path)) as source:
        for scan_start in sorted({start, max(start, end - _TAIL_BYTES)}, reverse=True):
            quote_states = (False, True)
            _seek_line(source, scan_start)
            while block := source.read(min(BLOCK_BYTES, max(end - source.tell(), 0))):
                lines = block if block.endswith(b"\n") else block + source.readline()
                quote_states = tuple(
                    _ends_in_quotes(lines, in_quotes) for in_quotes in quote_states
                )
            if quote_states[0] == quote_states[1]:
                break
    return quote_states


def file_pieces(
    files: FileSystem,
    path: str,
    span: tuple[SplitPoint, SplitPoint] | None,
    encoding: str,
) -> Iterator[tuple]:
    """Yield (path, is_file_start, text) chunks for the records starting in `span`, or the whole file if it is None."""
    with (
        io.BufferedReader(files.open_input_file(path))
        if span
        else files.open_input_stream(path)
    ) as source:
        if span:
            end, start = (
                _seek_record(source, split_point) for split_point in reversed(span)
            )
            chunks = iter_record_chunks(
                lambda size: source.read(min(size, end - source.tell())),
                BLOCK_BYTES,
                start == 0,
            )
        else:
            chunks = iter_record_chunks(source.read, BLOCK_BYTES)
        for is_file_start, chunk in chunks:
            yield path, is_file_start, chunk.decode(encoding, "replace")


def _complete_records_length(text: bytes) -> int:
    """Return the total byte length of the newline-terminated records at the start of `text`."""
    return (
        _COMPLETE_RECORDS_PATTERN.match(text).end()
        if b'"' in text
        else text.rfind(b"\n") + 1
    )


def _ends_in_quotes(lines: bytes, begins_in_quotes: bool) -> bool:
    text = b'"' * begins_in_quotes + lines
    return _complete_records_length(text) < len(text)


def _seek_line(source: BinaryIO, position: int) -> None:
    source.seek(max(position - 1, 0))
    if position:
        source.readline()


def _seek_record(source: BinaryIO, split_point: SplitPoint) -> int:
    _seek_line(source, split_point.position)
    in_quotes = split_point.in_quotes
    while in_quotes and (line := source.readline()):
        in_quotes = _ends_in_quotes(line, True)
    return source.tell()
