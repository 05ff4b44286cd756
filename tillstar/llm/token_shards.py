"""Write and read token ids as binary shards, pre-shuffled into training order.

The token ids of all documents are concatenated into one stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot (its position in training order), and each shard holds a contiguous range
of slots. Training can therefore read the files sequentially and resume at any slot with one seek. A complete
output folder contains:

    shard-000000.bin ...   little-endian token ids, one sequence every `stride` bytes
    index/                 a Parquet table with one row per sequence
    manifest.json          the `ShardLayout`, written last
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.documents import slice_texts, text_bytes
from tillstar.llm.feistel import Permutation
from tillstar.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary
from tillstar.operators.joins import get_shuffle_partitions
from tillstar.sinks.whole_files import whole_file
from tillstar.storage import list_entry_names, make_folder, materialize, release, to_uri

MANIFEST_FILE = "manifest.json"
INDEX_SCHEMA = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, tokens int, doc_ids array<bigint>, crc32 bigint"

# A run is a contiguous span of token ids: its start offset, its documents, and their end offsets relative to its start.
_RUN_SCHEMA = (
    "start bigint, tokens int, packed binary, doc_ids array<bigint>, ends array<bigint>"
)
_RUN_TOKENS = 1 << 18
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. The last sequence of the stream is padded with `end_of_text`."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: str = "epoch-0",
) -> DataFrame:
    """Tokenize each document's full text, write the shards to an empty or new `folder`, and return the index.

    Each index row has the sequence's `slot`, `shard` and `byte_offset`, its position in the stream, its `tokens`
    count excluding padding, the `doc_ids` it contains, and the `crc32` of its bytes. Documents are concatenated in
    the order of `docs`, so the same rows in the same order with the same `key` produce identical files. Use a
    different key for each epoch.

    A null or empty text yields only the end-of-text token, a null `doc_id` stays null, duplicate rows are kept,
    and other columns are ignored. Empty input produces a manifest with no shards. A retried task overwrites whole
    files.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("Sequences and shards cannot be empty.")
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    runs = materialize(
        _map_rows(
            texts,
            lambda batches: _tokenize(batches, vocabulary),
            f"split int, {_RUN_SCHEMA}",
        ),
        "tokens",
    )

    # One offset per input split is enough to position all its runs in the stream without shuffling them.
    split_offsets, total_tokens = {}, 0
    for split, count in sorted(runs.groupBy("split").sum("tokens").collect()):
        split_offsets[split], total_tokens = total_tokens, total_tokens + count
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        shard_sequences,
        vocabulary.dtype.str,
        vocabulary.end_of_text,
        key,
    )
    zstd_dict = b"".join(
        _TokenCodec(layout.dtype).unpack(run).tobytes()
        for run in runs.select("packed").take(1)
    )
    segments = _map_rows(
        runs,
        lambda batches: _assign_slots(
            _iter_rows(batches), split_offsets, layout, zstd_dict
        ),
        f"slot bigint, {_RUN_SCHEMA}",
    )

    num_partitions = max(min(layout.shards, get_shuffle_partitions(docs)), 1)
    partition_id = F.expr(
        f"slot div {shard_sequences} * {num_partitions} div {max(layout.shards, 1)}"
    ).cast("int")
    sorted_segments = (
        segments.drop("ends")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "start")
    )
    make_folder(spark, folder)
    uri = to_uri(spark, folder)
    index = _map_rows(
        sorted_segments,
        lambda batches: _write_shards(_iter_rows(batches), uri, layout, zstd_dict),
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")
    release(runs)
    _write_file(uri, MANIFEST_FILE, [json.dumps(asdict(layout), indent=2).encode()])
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_layout(uri: str) -> ShardLayout:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_slots(
    uri: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (slot, ids) in training order, from `first_slot` to `end_slot` (exclusive). Does not require Spark."""
    layout, (fs, path) = read_layout(uri), FileSystem.from_uri(uri)
    slots = range(layout.sequences)[first_slot:end_slot]
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as source:
            while batch_slots := list(islice(shard_slots, _ROWS_PER_BATCH)):
                content = source.read_at(
                    len(batch_slots) * layout.stride,
                    batch_slots[0] % layout.shard_sequences * layout.stride,
                )
                yield from zip(
                    batch_slots,
                    np.frombuffer(content, layout.dtype).reshape(
                        len(batch_slots), layout.sequence_length
                    ),
                )


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Return (slot, ids) for every sequence from `first_slot` onward, reading shards in parallel."""
    uri = to_uri(spark, folder)
    layout = read_layout(uri)

    def read_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            shard_start = row["id"] * layout.shard_sequences
            for slot, token_ids in read_slots(
                uri, max(shard_start, first_slot), shard_start + layout.shard_sequences
            ):
                yield {"slot": slot, "ids": token_ids.astype(np.int32)}

    shards = spark.range(first_slot // layout.shard_sequences, layout.shards)
    return _map_rows(shards, read_sequences, "slot bigint, ids array<int>")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _map_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields large rows one at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


class _TokenCodec:
    """Compresses token ids for intermediate storage and shuffles, where Spark's built-in codecs do poorly.

    A single sequence is too short to contain many repeats, so it is compressed with `zstd_dict`, a dictionary of
    typical token ids.
    """

    def __init__(self, dtype: np.dtype | str, zstd_dict: bytes = b""):
        compression_dict = zstandard.ZstdCompressionDict(
            zstd_dict, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Many words are only two tokens long, which is below the default minimum match length.
        params = zstandard.ZstdCompressionParameters.from_level(6, min_match=4)
        self.pack = zstandard.ZstdCompressor(
            dict_data=compression_dict, compression_params=params
        ).compress
        self._decompress = zstandard.ZstdDecompressor(compression_dict).decompress
        self._dtype = dtype

    def unpack(self, run: dict) -> np.ndarray:
        return np.frombuffer(self._decompress(run["packed"]), self._dtype)


def _split_at_sequence_boundaries(
    run_start: int,
    token_ids: np.ndarray,
    doc_ids: list,
    doc_ends: np.ndarray,
    length: int,
    codec: _TokenCodec,
) -> Iterator[dict]:
    """Split the run beginning at `run_start` at every stream offset that is a multiple of `length`."""
    starts = np.maximum(np.arange(-(run_start % length), len(token_ids), length), 0)
    stops = np.append(starts[1:], len(token_ids))
    first_docs = np.searchsorted(doc_ends, starts, side="right")
    stop_docs = np.searchsorted(doc_ends, stops) + 1
    for start, stop, first_doc, stop_doc in np.column_stack(
        [starts, stops, first_docs, stop_docs]
    ).tolist():
        yield {
            "start": run_start + start,
            "tokens": stop - start,
            "packed": codec.pack(token_ids[start:stop].tobytes()),
            "doc_ids": doc_ids[first_doc:stop_doc],
            "ends": doc_ends[first_doc:stop_doc] - start,
        }


def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[dict]:
    split = TaskContext.get().partitionId()
    offset = 0
    codec = _TokenCodec(vocabulary.dtype)
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in slice_texts(batch["text"].to_pylist(), TOKEN_SLICE_BYTES):
            token_ids, doc_ends = vocabulary.encode(texts)
            for run in _split_at_sequence_boundaries(
                offset,
                token_ids,
                list(islice(doc_ids, len(texts))),
                doc_ends,
                _RUN_TOKENS,
                codec,
            ):
                yield run | {"split": split}
            offset += len(token_ids)


def _assign_slots(
    runs: Iterable[dict],
    split_offsets: dict[int, int],
    layout: ShardLayout,
    zstd_dict: bytes,
) -> Iterator[dict]:
    storage_codec = _TokenCodec(layout.dtype)
    shuffle_codec = _TokenCodec(layout.dtype, zstd_dict)
    for run in runs:
        start = split_offsets[run["split"]] + run["start"]
        token_ids = storage_codec.unpack(run)
        segments = list(
            _split_at_sequence_boundaries(
                start,
                token_ids,
                run["doc_ids"],
                np.array(run["ends"]),
                layout.sequence_length,
                shuffle_codec,
            )
        )
        slots = layout.order.forward(
            start // layout.sequence_length + np.arange(len(segments))
        )
        yield from (
            segment | {"slot": slot} for segment, slot in zip(segments, slots.tolist())
        )


def _write_shards(
    segments: Iterable[dict], uri: str, layout: ShardLayout, zstd_dict: bytes
) -> Iterator[dict]:
    """Stream the sorted `segments` to shard files, yielding each file's index rows once it is fully written."""
    codec = _TokenCodec(layout.dtype, zstd_dict)

    def assemble_sequences(
        shard_segments: Iterable[dict], index_rows: list[dict]
    ) -> Iterator[bytes]:
        for slot, slot_segments in groupby(shard_segments, itemgetter("slot")):
            token_ids = np.full(
                layout.sequence_length, layout.end_of_text, layout.dtype
            )
            doc_ids = []
            doc_continues = False
            for segment in slot_segments:
                sequence, offset = divmod(segment["start"], layout.sequence_length)
                token_ids[offset : offset + segment["tokens"]] = segment_tokens = (
                    codec.unpack(segment)
                )
                doc_ids += segment["doc_ids"][doc_continues:]
                doc_continues = int(segment_tokens[-1] != layout.end_of_text)
            shard, slot_in_shard = divmod(slot, layout.shard_sequences)
            location = {
                "slot": slot,
                "shard": shard,
                "byte_offset": slot_in_shard * layout.stride,
                "sequence": sequence,
            }
            index_rows.append(
                location
                | {
                    "tokens": offset + len(segment_tokens),
                    "doc_ids": doc_ids,
                    "crc32": zlib.crc32(token_ids),
                }
            )
            yield token_ids.tobytes()

    for shard_id, shard_segments in groupby(
        segments, lambda segment: segment["slot"] // layout.shard_sequences
    ):
        index_rows: list[dict] = []
        _write_file(
            uri, shard_name(shard_id), assemble_sequences(shard_segments, index_rows)
        )
        yield from index_rows


def _write_file(uri: str, name: str, chunks: Iterable[bytes]) -> None:
    fs, path = FileSystem.from_uri(uri)
    with whole_file(fs, f"{path}/{name}") as target:
        for chunk in chunks:
            target.write(chunk)
