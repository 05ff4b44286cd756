"""An exact Jaccard self-join. Candidates are matched on signatures, and every similar pair shares at least one."""

import json
import math
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.checks import key_counts
from tillstar.operators.joins import lookup_join, tiled_join
from tillstar.storage import materialize

MAX_SHORT_SET_SIZE = 10


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, max_short_size: int = MAX_SHORT_SET_SIZE
) -> DataFrame:
    """Return all pairs label_a < label_b whose `tokens` have a Jaccard similarity of at least `threshold`.

    `sets` has a unique `label` and an array of distinct `tokens` per row. Empty sets match nothing.
    """
    sets = sets.filter(F.size("tokens") > 0).withColumn(
        "id", F.monotonically_increasing_id()
    )
    sets = materialize(sets, "sets").withColumn("size", F.size("tokens"))
    signatures = _subset_signatures(sets, threshold, max_short_size).unionByName(
        _prefix_filter_signatures(sets, threshold, max_short_size)
    )
    signatures = materialize(signatures, "signatures")

    def add_suffix(df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})

    smaller = add_suffix(
        signatures.filter(~F.col("as_larger")).drop("as_larger"), ["id", "size"], "a"
    )
    larger = add_suffix(
        signatures.filter("as_larger").drop("as_larger"), ["id", "size"], "b"
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    candidates = (
        tiled_join(smaller, larger, ["signature"])
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("id_a") < F.col("id_b")))
        )
        .filter(size_a * threshold.denominator >= size_b * threshold.numerator)
        .select("id_a", "id_b")
        .distinct()
    )
    for suffix in "ab":
        candidates = lookup_join(
            candidates, add_suffix(sets, sets.columns, suffix), [f"id_{suffix}"]
        )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union_size = size_a + size_b - overlap
    return candidates.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    ).select(
        F.least("label_a", "label_b").alias("label_a"),
        F.greatest("label_a", "label_b").alias("label_b"),
        (overlap / union_size).alias("similarity"),
    )


def _subset_signatures(
    sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Generate signatures for pairs of short sets: one per subset whose size is the pair's minimum overlap.

    Sets that share such a signature meet the threshold, so frequent tokens cause no unnecessary comparisons.
    """
    subset_specs = {size: [] for size in range(max_short_size + 1)}
    for size_pair_id, sizes in enumerate(
        combinations_with_replacement(range(1, max_short_size + 1), 2)
    ):
        min_overlap = math.ceil(sum(sizes) * threshold / (1 + threshold))
        if min_overlap <= min(sizes):
            for size, as_larger in zip(sizes, (False, True)):
                omissions = combinations(range(size), size - min_overlap)
                subset_specs[size] += [
                    {"pairing": size_pair_id, "as_larger": as_larger, "omit": o}
                    for o in omissions
                ]
    specs_by_size = F.from_json(
        F.lit(json.dumps(list(subset_specs.values()))),
        "array<array<struct<pairing: int, as_larger: boolean, omit: array<int>>>>",
    )
    hashed = sets.filter(F.col("size") <= max_short_size).select(
        "id",
        "size",
        F.transform(F.sort_array("tokens"), lambda token: F.xxhash64(token)).alias(
            "hashes"
        ),
    )
    subset = F.filter("hashes", lambda _, index: ~F.array_contains("omit", index))
    return hashed.select("*", F.inline(F.get(specs_by_size, F.col("size")))).select(
        F.xxhash64("pairing", subset).alias("signature"), "as_larger", "id", "size"
    )


def _prefix_filter_signatures(
    sets: DataFrame, threshold: Fraction, max_short_size: int
) -> DataFrame:
    """Generate signatures for pairs with a long set, using just enough of the rarest tokens to find every match.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    size = F.col("size")
    tokens = sets.filter(size >= math.ceil(threshold * (max_short_size + 1))).select(
        "id", "size", F.explode("tokens").alias("token")
    )
    ranked = (
        lookup_join(tokens, key_counts(tokens, ["token"]), ["token"])
        .groupBy("id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("row_count", "token")))["token"].alias(
                "tokens"
            )
        )
    )

    def prefix_len(min_overlap_ratio: Fraction) -> Column:
        return (
            size
            - F.ceil(size * min_overlap_ratio.numerator / min_overlap_ratio.denominator)
            + 1
        )

    # The smaller set of a pair must share a larger fraction of its tokens, so a shorter prefix is enough.
    pos = F.col("place")
    sides = F.array(
        F.when(pos < prefix_len(2 * threshold / (1 + threshold)), False),
        F.when(size > max_short_size, True),
    )
    return (
        ranked.select(
            "id",
            "size",
            F.posexplode(F.slice("tokens", 1, prefix_len(threshold))).alias(
                "place", "token"
            ),
        )
        .select(
            F.xxhash64("token").alias("signature"),
            F.explode(sides).alias("as_larger"),
            "id",
            "size",
        )
        .filter(F.col("as_larger").isNotNull())
    )
