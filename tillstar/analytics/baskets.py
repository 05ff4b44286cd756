"""Market basket analysis. A basket is the set of products purchased under one invoice number."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.lines import is_sale
from tillstar.operators.baskets import Baskets
from tillstar.operators.graphs import symmetrize_edges, page_rank
from tillstar.operators.joins import lookup_join


def build_baskets(orders: DataFrame) -> Baskets:
    return Baskets.of(
        orders.filter(is_sale())
        .select("invoice_no", "stock_code")
        .toDF("basket", "item")
    )


def _build_copurchase_edges(baskets: Baskets, min_baskets: int) -> DataFrame:
    return baskets.frequent_pairs(min_baskets).toDF("node", "neighbour", "weight")


def get_directed_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return each frequent pair in both directions, with basket counts for the pair (`together`) and each item."""
    pairs = symmetrize_edges(_build_copurchase_edges(baskets, min_baskets)).toDF(
        "antecedent", "consequent", "together"
    )
    for side in ("antecedent", "consequent"):
        pairs = lookup_join(
            pairs, baskets.item_counts.toDF(side, f"with_{side}"), [side]
        )
    return pairs


def mine_association_rules(
    orders: DataFrame, min_baskets: int = 5, min_confidence: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return pairwise association rules (antecedent -> consequent) with support, confidence and lift."""
    baskets = build_baskets(orders)
    pair_count = F.col("together")
    confidence = pair_count / F.col("with_antecedent")
    return (
        get_directed_pairs(baskets, min_baskets)
        .filter(
            pair_count * min_confidence.denominator
            >= F.col("with_antecedent") * min_confidence.numerator
        )
        .select(
            "antecedent",
            "consequent",
            pair_count.alias("basket_count"),
            (pair_count / baskets.count).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / baskets.count)).alias("lift"),
        )
    )


def mine_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return itemsets of any size that meet both the `min_baskets` count and the `min_support` fraction."""
    baskets = build_baskets(orders)
    return baskets.frequent_itemsets(
        max(min_baskets, math.ceil(baskets.count * min_support))
    ).select(
        F.array_join("items", "|").alias("stock_codes"),
        F.size("items").alias("set_size"),
        "basket_count",
    )


def compute_product_pagerank(
    orders: DataFrame, min_baskets: int = 2, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    baskets = build_baskets(orders)
    scores = page_rank(
        _build_copurchase_edges(baskets.ranked, min_baskets), iterations, damping
    )
    product_scores = lookup_join(
        scores, baskets.ranks.toDF("stock_code", "node"), ["node"]
    )
    return product_scores.select("stock_code", "neighbour_count", "score")
