"""Queries that run the operators with production settings on a directory of `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.ball_tree import top_inner_products
from tillstar.llm.language import identify_languages, train_language_model
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
)
from tillstar.llm.neighbours import build_index, nearest_neighbours
from tillstar.llm.packing import BinConstraints, pack_documents
from tillstar.llm.quality import score_quality, train_quality
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.llm.token_shards import write_token_shards
from tillstar.llm.tokens import Vocabulary, count_tokens
from tillstar.llm.toxicity import score_toxicity, train_toxicity
from tillstar.operators.joins import lookup_join
from tillstar.storage import create_temp_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(share=1.5, max_epochs=2)
SEQUENCE_CONSTRAINTS = BinConstraints(capacity=4096, max_sources=4)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training to measure accuracy."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, using a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.5).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, using a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the learned index to find the 5 nearest neighbours by cosine similarity for each id divisible by 50.

    `held_out_recall` is the index's recall against brute-force search on sampled vectors excluded from training.
    """
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors_df)
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbours_df.withColumn("held_out_recall", F.lit(index.router.recall))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for each id divisible by 20, with components quantized as floor(64 * x)."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, the coverage of its best match, and all matching passages."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    coverage = F.coalesce(F.array_max("matches.coverage"), F.lit(0.0))
    return scanned_df.select(
        "doc_id", "licenses", coverage.alias("coverage"), "matches"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary directory as shuffled shards of token ids, and return the shard index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_token_shards(
        docs, Vocabulary.load(), create_temp_folder(spark, "shards")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard positions in the mix. Duplicates are reported separately."""
    sizes_df = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    mix = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), MIX_CONFIG
    )
    placements = F.sort_array(F.collect_list(F.struct("shard", "position")))
    usage_df = mix.placements.groupBy("row_key", "copy").agg(
        F.sum("taken").alias("taken"), placements.alias("places")
    )
    documents_df = lookup_join(
        sizes_df.join(usage_df, ["row_key", "copy"], "left"),
        F.broadcast(mix.sources),
        ["source"],
    )
    sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
    return documents_df.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "places",
    )


def pack_into_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences by token count, treating case-insensitive duplicate texts as one cluster."""
    token_counts_df = count_tokens(
        docs.select("doc_id", "source", "text"), Vocabulary.load()
    )
    items_df = token_counts_df.withColumns(
        {"size": F.col("tokens"), "cluster": F.xxhash64(F.lower("text"))}
    )
    return pack_documents(items_df, SEQUENCE_CONSTRAINTS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each piece of every document."""
    return pack_into_sequences(read_corpus_table(spark, data_dir, "documents"))
