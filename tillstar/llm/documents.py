"""Helpers for document DataFrames, which have `doc_id`, `text` and any number of other columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.operators.rows import first_per_key

# Vectorized code is fastest at this slice size, because its working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 17

_COPIES_PER_BLOCK = 4096


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty. Passing bytes keeps invalid UTF-8 from failing tasks."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text has a count of 0."""
    num_words = F.regexp_count(
        F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return num_words.cast("bigint")


def slice_texts(
    texts: Sequence[bytes], slice_bytes: int = SLICE_BYTES
) -> Iterator[Sequence[bytes]]:
    """Yield consecutive slices of `texts` of about `slice_bytes` each. Individual texts are never split."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= slice_bytes or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def annotate(
    docs: DataFrame,
    annotator: Callable[[Sequence[bytes]], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed by calling `annotator` on each slice of texts.

    Only the text is sent to Python, once, and there is no shuffle. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for batch in slice_texts(texts.to_pylist(), slice_bytes):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(annotator(batch), arrow_type, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # The generator prevents Catalyst from duplicating the UDF call in every filter on its output.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(annotate_udf(text_bytes())))
    )


def row_key(*columns: str) -> Column:
    """Build a key that identifies a document in narrow tables, even if its `doc_id` is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text", *columns).alias("content"))


def replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `count` times, replacing that column with a zero-based `copy` index.

    Copies are generated in repartitioned blocks, so no single array or task holds all copies of a high-count row.
    """
    blocks = counts_df.withColumn(
        "first", F.explode(F.expr(f"sequence(0L, count - 1, {_COPIES_PER_BLOCK}L)"))
    )
    copy_index = F.explode(
        F.expr(f"sequence(first, least(first + {_COPIES_PER_BLOCK}, count) - 1)")
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("copy", copy_index)
        .drop("count", "first")
    )


def fetch_documents(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join `keys_df` to `docs` where `row_key` equals `key`, adding the full document row as the `document` struct.

    Documents are deduplicated deterministically by key. The deduplication and the join share one shuffle of the texts.
    """
    # A materialized key has nullable fields. Cast up front, since an implicit cast in the join would add a shuffle.
    keyed_docs = docs.select(
        key.cast(keys_df.schema["row_key"].dataType).alias("row_key"),
        F.struct("*").alias("document"),
    )
    tiebreaker = F.col("document").dropFields("text").cast("string")
    return first_per_key(keyed_docs, ["row_key"], [tiebreaker]).join(keys_df, "row_key")
