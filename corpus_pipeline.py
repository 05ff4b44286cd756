"""Pipeline that turns raw documents into packed training sequences. Part of the `tillstar.llm` package.

Each stage takes the session, the previous stage's output and the directory of corpus tables. All stages but the last
return unmodified input rows and preserve the input schema, regardless of column names. Empty input gives empty output.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.language import identify_languages, train_language_model
from tillstar.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    get_mixed_documents,
)
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.toxicity import score_toxicity, train_toxicity
from tillstar.session import build_session
from tillstar.storage import materialize, release

# Low enough to keep a text that is split evenly among three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not in one of the corpus's labelled languages.

    The `lang` column may be null. Duplicate rows are preserved.
    """
    model = train_language_model(queries.read_corpus_table(spark, sf_dir, "documents"))
    return (
        identify_languages(_wrap_row_in_struct(docs), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null text is treated as empty. Duplicate rows are preserved.
    """
    corpus, labels = (
        queries.read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels")
    )
    return (
        score_toxicity(_wrap_row_in_struct(docs), train_toxicity(corpus, labels))
        .filter("predicted = 0")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping a single row with the lowest ID per group.

    Null texts and texts without words form one group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights.

    A null source is treated as its own source. Texts without words are dropped.
    """
    sizes = compute_document_sizes(docs)
    config = replace(queries.MIX_CONFIG, whole_documents=True)
    return get_mixed_documents(
        docs,
        mix_sources(
            sizes, assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS), config
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, placing duplicate documents in separate sequences.

    Null or empty text becomes a single end-of-text token.
    """
    return queries.pack_into_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so columns added by an operator cannot collide with input columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
