"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"

SYLLABLES = {
    "en": "the and ing wh ould ea sh ly ough".split(),
    "de": "sch ung keit ach ein tz ber ü pf".split(),
    "ru": "пре ств ова ни ски де ло жи мо".split(),
}

# Names that collide with the operators' own columns, including case variants.
CONFLICTING_COLUMNS = (
    "score Predicted label lot keys spans lang_pred fingerprint root component_id row_key document matches licenses"
    " tokens split start shard position count group copy part vector col _rank"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (1, generate_text(1), "en", "web"),
    (2, None, None, None),
    (3, "", "en", None),
    (4, " \t\r\n", None, "web"),
    (None, generate_text(5), "en", "books"),
    (None, None, None, None),
    (6, generate_text(6, 120_000), "en", "books"),
    (7, "x" * 200_000, "en", ""),
    (8, "\x00 \U0001f600 e\u0301 \ufeff İ 漢字", "de", "web"),
    (-9, generate_text(9, lang="de"), "de", "web"),
]


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame with nulls, duplicates, extreme texts and conflicting column names."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("own").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def create_embeddings_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Create an embeddings DataFrame with sequential IDs starting at 0."""
    return create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))


def brute_force_top_k(
    scores: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return each query's top k neighbors as (query_id, rank, vec_id, score), using the full score matrix."""
    rows = []
    for query_id in query_ids:
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores[query_id], kind="stable")
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, float(scores[query_id, vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows
