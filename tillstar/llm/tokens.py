"""Tokenize text with a byte-level BPE vocabulary."""

import base64
import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillstar.llm.documents import annotate, slice_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word in a slice is encoded once, so larger slices save work.
TOKEN_SLICE_BYTES = 16 << 20
_PIECE_BATCH_SIZE = 1 << 14

# The leading bytes of all UTF-8 whitespace characters, plus the ASCII control characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file: one base64 token and its id per line. The next unused id is end-of-text."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the rank file at `path`, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary file, or set TOKENIZER_DIR."
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        return (
            max(int(line.split()[-1]) for line in self.ranks.splitlines() if line) + 1
        )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        lines = (line.rpartition(b" ") for line in self.ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, with `end_of_text` after each text, and their end offsets.

        The pattern always splits before a space followed by a non-whitespace character. The pieces between such
        spaces can therefore be deduplicated and encoded independently without changing the result.
        """
        slices = [_pretokenize(text_slice) for text_slice in slice_texts(texts)]
        pieces = (
            pa.chunked_array([slice_pieces for slice_pieces, _ in slices], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        distinct_piece_tokens = self._encode_each(pieces.dictionary)
        encoded, lengths, offset = [], [], 0
        for slice_pieces, text_ends in slices:
            slice_tokens = distinct_piece_tokens.take(
                pieces.indices.slice(offset, len(slice_pieces))
            )
            end_offsets = slice_tokens.offsets.to_numpy()[text_ends]
            encoded.append(
                np.insert(slice_tokens.values.to_numpy(), end_offsets, self.end_of_text)
            )
            lengths.append(np.diff(end_offsets, prepend=0) + 1)
            offset += len(slice_pieces)
        return np.concatenate(encoded), np.cumsum(np.concatenate(lengths))

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        token_ids = array(self.dtype.char)
        offsets = array("q", [0])
        encode = self.encoding.encode_ordinary
        for batch_start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            for piece in pieces.slice(batch_start, _PIECE_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            ):
                token_ids.fromlist(encode(piece.decode(errors="replace")))
                offsets.append(len(token_ids))
        return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(token_ids))


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by non-whitespace. Return the pieces and each text's end index in them."""
    content = b"".join(texts)
    data = np.frombuffer(content, np.uint8)
    text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[0] = is_boundary[text_ends] = is_boundary[
        spaces[~_MAY_BE_SPACE[data[spaces + 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (boundaries, content))],
    )
    return pieces, np.searchsorted(boundaries, text_ends)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `tokens`, the token count of the full text including end-of-text. A null or empty text counts as 1."""

    def compute_counts(texts: Sequence[bytes]) -> list[np.ndarray]:
        return [np.diff(vocabulary.encode(texts)[1], prepend=0)]

    return annotate(docs, compute_counts, "tokens bigint", TOKEN_SLICE_BYTES)
