"""Duplicate product detection based on descriptions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import trim_to_null, word_set
from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_missing, with_column_evaluated_once
from tillstar.operators.similarity import find_similar_pairs


def find_similar_descriptions(
    stock: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return description pairs whose case-insensitive word sets have a Jaccard similarity of at least `threshold`."""
    descriptions = (
        drop_missing(stock, ["description"])
        .select(F.col("description").alias("label"))
        .distinct()
    )
    pairs = find_similar_pairs(
        with_column_evaluated_once(descriptions, "tokens", word_set("label")), threshold
    )
    return pairs.toDF("description_a", "description_b", "similarity")


def resolve_product_identities(stock: DataFrame) -> DataFrame:
    """Label each stock code with the minimum code and size of its connected component, linking by shared name."""
    product_names = drop_missing(
        stock.select("stock_code", F.lower(trim_to_null("description")).alias("name")),
        ["name"],
    )
    # An edge from each code to the minimum code for its name yields the same components as all pairwise edges.
    min_codes = product_names.groupBy("name").agg(F.min("stock_code").alias("anchor"))
    edges = (
        lookup_join(product_names, min_codes, ["name"])
        .select("stock_code", "anchor")
        .toDF("node", "neighbour")
    )
    components = connected_components(edges).toDF("stock_code", "group_code")
    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    product_groups = (
        stock.select("stock_code").distinct().join(components, "stock_code", "left")
    )
    product_groups = product_groups.withColumn(
        "group_code", F.coalesce("group_code", "stock_code")
    )
    return lookup_join(product_groups, group_sizes, ["group_code"]).fillna(
        {"group_size": 1}
    )
