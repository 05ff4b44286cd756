"""Learn a two-level product hierarchy from shared description words and shared buyers."""

from itertools import combinations

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import word_set
from tillstar.lines import is_sale
from tillstar.models.training import feature_vector, fit_kmeans
from tillstar.operators.checks import key_counts
from tillstar.operators.joins import get_parallelism, hash_partition_id, lookup_join
from tillstar.operators.rows import union_by_name, top_n_per_key
from tillstar.storage import cached, materialize, release

EMBEDDING_COLUMNS = [f"axis_{index}" for index in range(32)]
SMOOTHING_PASSES = 2
LABEL_WORDS = 3

# Total weight of a product's words relative to its buyers. Kept low because colours and materials span categories.
WORD_WEIGHT = 0.3

# Use one partition per core, or more if a partition would exceed these sizes.
LINKS_PER_PARTITION = 5_000_000
PRODUCTS_PER_PARTITION = 250_000


def categorize_products(
    stock: DataFrame, orders: DataFrame, categories: int = 48, departments: int = 6
) -> DataFrame:
    """Return each listed or ordered stock code with its department, its category and a keyword label for each.

    A product's features are its description words and its buyers. Products are embedded in a low-dimensional space
    where those with shared features are close. K-means clusters them into categories, and nearby categories are
    merged into departments. Fewer clusters than requested are returned only if there are too few distinct
    embeddings. A product with no shared features gets nulls.
    """
    words = stock.select(
        "stock_code", F.explode(word_set("description")).alias("word")
    ).distinct()
    words = materialize(words, "words")
    links = _build_weighted_features(
        words, orders.filter(is_sale()).select("stock_code", "customer_id")
    )
    assignments = _cluster_products(_embed_products(links), categories, departments)
    release(links)

    stock_codes = (
        stock.select("stock_code").union(orders.select("stock_code")).distinct()
    )
    hierarchy = stock_codes.join(assignments, "stock_code", "left")
    for level in ("department", "category"):
        hierarchy = lookup_join(
            hierarchy, _label_clusters(words, assignments, level), [level]
        )
    return hierarchy.select(
        "stock_code", "department", "department_label", "category", "category_label"
    )


def _choose_partition_count(df: DataFrame, link_count: int, product_count: int) -> int:
    return max(
        get_parallelism(df),
        link_count // LINKS_PER_PARTITION,
        product_count // PRODUCTS_PER_PARTITION,
    )


def _build_weighted_features(words: DataFrame, sales: DataFrame) -> DataFrame:
    """Return (stock_code, trait, weight) with IDF weights, normalized separately over a product's words and buyers.

    Features are partitioned by product once and weighted within each partition. Only their counts are reshuffled.
    """
    raw_features = union_by_name([words, sales])
    product_count = raw_features.select("stock_code").distinct().count()
    (link_count,) = raw_features.agg(
        F.approx_count_distinct(F.xxhash64(*raw_features.columns))
    ).first()
    num_partitions = _choose_partition_count(raw_features, link_count, product_count)
    with_partition_id = union_by_name([words, sales.distinct()]).withColumn(
        "lane", hash_partition_id("stock_code", num_partitions)
    )
    is_word = F.col("word").isNotNull()
    feature_hash = F.when(is_word, F.xxhash64("word")).otherwise(
        F.xxhash64("customer_id")
    )
    features = with_partition_id.repartitionById(num_partitions, "lane").withColumns(
        {"is_word": is_word, "trait": feature_hash}
    )
    with cached(features.drop("word", "customer_id")) as features:
        product_frequency = (
            F.sum("row_count").over(Window.partitionBy("trait")).alias("holders")
        )
        shared_features = key_counts(features, ["trait", "lane"]).select(
            "trait", F.col("lane").alias("home"), product_frequency
        )
        shared_features = (
            shared_features.filter(F.col("holders") > 1)
            .repartitionById(num_partitions, "home")
            .hint("shuffle_hash")
        )
        # Spark only reuses a cached DataFrame's partitioning once the cache has been materialized.
        features.count()
        with_frequency = lookup_join(
            features,
            shared_features,
            ["trait"],
            "inner",
            F.col("lane") == F.col("home"),
        )
        idf = F.log1p(product_count / F.col("holders"))
        total_idf = F.sum(idf).over(Window.partitionBy("stock_code", "lane", "is_word"))
        weight = F.when(F.col("is_word"), WORD_WEIGHT).otherwise(1.0) * idf / total_idf
        return materialize(
            with_frequency.select("stock_code", "trait", weight.alias("weight")),
            "links",
        )


def _embed_products(links: DataFrame) -> DataFrame:
    """Embed products by giving each feature a random vector, then alternately averaging product and feature vectors.

    This power iteration smooths out noise and preserves the broad structure of the product-feature graph. Each pass
    takes two joins and two aggregations over the links, with no pairwise product comparisons.

    The links are partitioned by product once, so product embeddings stay within their partition. Only feature
    embeddings are shuffled, at most once from and to each partition per pass.
    """

    def average_embeddings(embedded_links: DataFrame, *keys: str) -> DataFrame:
        means = [
            (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)
            for axis in EMBEDDING_COLUMNS
        ]
        return embedded_links.groupBy(*keys).agg(*means)

    def join_embeddings(embeddings: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            partitioned_links,
            embeddings.withColumnRenamed("lane", "home"),
            [join_key],
            where=F.col("lane") == F.col("home"),
        )

    num_partitions = _choose_partition_count(
        links, *links.agg(F.count("*"), F.approx_count_distinct("stock_code")).first()
    )
    # Filter out nulls up front so that no join adds its own filter and all joins reuse one shuffle of the links.
    links = links.filter(F.col("trait").isNotNull()).withColumn(
        "lane", hash_partition_id("stock_code", num_partitions)
    )
    partitioned_links = links.repartitionById(num_partitions, "lane")
    feature_partitions = links.select("trait", "lane").distinct()

    random_signs = {
        axis: F.getbit("trait", F.lit(index)) - 0.5
        for index, axis in enumerate(EMBEDDING_COLUMNS)
    }
    products = average_embeddings(
        partitioned_links.withColumns(random_signs), "lane", "stock_code"
    )
    for _ in range(SMOOTHING_PASSES):
        features = average_embeddings(
            join_embeddings(products.hint("shuffle_hash"), "stock_code"), "trait"
        ).join(feature_partitions, "trait")
        products = average_embeddings(
            join_embeddings(features.repartitionById(num_partitions, "lane"), "trait"),
            "lane",
            "stock_code",
        )
    products = materialize(products.drop("lane"), "directions")
    centroid = products.agg(
        *[F.zeroifnull(F.avg(axis)) for axis in EMBEDDING_COLUMNS]
    ).first()
    # Casting to float removes rounding differences due to summation order, which could change k-means results.
    offsets = [
        (F.col(axis) - mean).cast("float")
        for axis, mean in zip(EMBEDDING_COLUMNS, centroid)
    ]
    vectors = products.select("stock_code", feature_vector(offsets).alias("offset"))
    return (
        Normalizer(inputCol="offset", outputCol="features")
        .transform(vectors)
        .drop("offset")
    )


def _cluster_products(
    embeddings: DataFrame, categories: int, departments: int
) -> DataFrame:
    """Return (stock_code, category, department). K-means requires at least two clusters and is skipped otherwise."""
    product_count = embeddings.count()
    categories = min(
        categories,
        embeddings.select(F.xxhash64("features")).distinct().limit(categories).count(),
    )
    if categories < 2:
        return embeddings.select(
            "stock_code", F.lit(0).alias("category"), F.lit(0).alias("department")
        )
    model = fit_kmeans(
        embeddings, "stock_code", product_count, categories, iterations=20
    ).setPredictionCol("category")
    department_by_category = _merge_nearest_clusters(
        model.clusterCenters(), departments
    )
    department = F.get(F.lit(department_by_category), F.col("category")).alias(
        "department"
    )
    return materialize(
        model.transform(embeddings).select("stock_code", "category", department),
        "categories",
    )


def _merge_nearest_clusters(centroids: list[np.ndarray], num_groups: int) -> list[int]:
    """Merge category centroids into `num_groups` groups by Ward's criterion and return each centroid's group id."""

    def compute_merge_cost(pair: tuple[list[int], list[int]]) -> float:
        left, right = (
            np.mean([centroids[index] for index in group], axis=0) for group in pair
        )
        return np.sum((left - right) ** 2) / sum(1 / len(group) for group in pair)

    groups = [[index] for index in range(len(centroids))]
    while len(groups) > num_groups:
        target, source = min(combinations(groups, 2), key=compute_merge_cost)
        groups.remove(source)
        target += source
    group_by_centroid = {
        index: group_id for group_id, group in enumerate(groups) for index in group
    }
    return [group_by_centroid[index] for index in range(len(centroids))]


def _label_clusters(words: DataFrame, assignments: DataFrame, level: str) -> DataFrame:
    """Label each cluster with the words whose counts most exceed those expected for a cluster of its size."""
    cluster_word_counts = key_counts(
        lookup_join(words, assignments, ["stock_code"], "inner"), [level, "word"]
    )
    overall_word_counts = key_counts(words, ["word"]).withColumnRenamed(
        "row_count", "overall"
    )
    cluster_sizes = key_counts(assignments, [level]).withColumnRenamed(
        "row_count", "size"
    )
    excess_count = F.col("row_count") - F.col("size") / assignments.count() * F.col(
        "overall"
    )
    word_stats = lookup_join(
        lookup_join(cluster_word_counts, overall_word_counts, ["word"]),
        cluster_sizes,
        [level],
    )
    top_words = top_n_per_key(
        word_stats, [level], [excess_count.desc(), "word"], LABEL_WORDS
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"]
    return top_words.groupBy(level).agg(
        F.array_join(ranked_words, " ").alias(f"{level}_label")
    )
