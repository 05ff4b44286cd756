"""Exact item co-occurrence counts for market baskets. Large baskets are never sampled or truncated."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.checks import key_counts
from tillstar.operators.joins import lookup_join, tiled_join
from tillstar.operators.pairs import (
    count_total_pairs,
    build_partner_lists,
    count_cooccurrences,
)
from tillstar.operators.rows import union_by_name
from tillstar.operators.scans import Ordered, position
from tillstar.storage import materialize, release

BLOCK_ITEMS = 256

# One basket per bit of a bigint, excluding the sign bit.
MASKED_BASKETS = 63

# Maximum number of bitmasks to broadcast (12 bytes per item). Broadcasting prunes rare pairs without another shuffle.
BROADCAST_MASKS = 500_000


@dataclass(frozen=True)
class Baskets:
    """Baskets stored as a materialized table of (basket, is_large, items) blocks with sorted, distinct items.

    A small basket is a single block. A large basket is hash-partitioned into several, which limits each row, and
    each task's portion of a basket, to roughly `block_items` items.
    """

    blocks: DataFrame
    large_sizes: DataFrame
    block_items: int
    is_ranked: bool = False

    @classmethod
    def of(cls, entries: DataFrame, block_items: int = BLOCK_ITEMS) -> "Baskets":
        """Build baskets from (basket, item) rows, allowing duplicates. The input is scanned twice and shuffled once."""
        large_sizes = materialize(
            key_counts(entries, ["basket"]).filter(F.col("row_count") > block_items),
            "sizes",
        )
        return cls(
            _build_item_blocks(entries, large_sizes, block_items),
            large_sizes,
            block_items,
        )

    @cached_property
    def count(self) -> int:
        return (
            self.blocks.filter(~F.col("is_large"))
            .select("basket")
            .union(self.large_sizes.select("basket"))
            .count()
        )

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of baskets containing each item, as (item, basket_count)."""
        return materialize(
            _explode_blocks(self.blocks)
            .groupBy("item")
            .agg(F.count("*").alias("basket_count")),
            "items",
        )

    @cached_property
    def ranks(self) -> DataFrame:
        """The frequency rank of each item, as (item, rank). Rank 1 is the item in the most baskets."""
        ranked = (
            Ordered.of(self.item_counts, [], [F.desc("basket_count"), "item"])
            .running(rank=position())
            .rows
        )
        return materialize(ranked.select("item", F.col("rank").cast("int")), "ranks")

    @cached_property
    def ranked(self) -> "Baskets":
        """The same baskets with items encoded as integer `ranks`, which are much cheaper to shuffle than names."""
        entries = lookup_join(
            _explode_blocks(self.blocks), self.ranks, ["item"]
        ).select("basket", F.col("rank").alias("item"))
        return replace(
            self,
            blocks=_build_item_blocks(entries, self.large_sizes, self.block_items),
            is_ranked=True,
        )

    def frequent_pairs(
        self, min_count: int, masked_baskets: int = MASKED_BASKETS
    ) -> DataFrame:
        """Return pairs item_a < item_b that co-occur in at least `min_count` baskets, with the count in `together`.

        In a small basket each item pairs with fewer than `block_items` others, so the cost is linear in the
        input. The largest baskets are counted with bitmasks instead of enumerating pairs: each item has one bit
        per basket, and a pair's count is the number of shared bits. A frequent pair then only has to be generated
        once as a candidate. That still happens if each item skips its `min_count - 1` largest baskets, so the
        very largest generate no pairs. The remaining large-basket entries are joined in tiles of bounded size.
        """
        if not self.is_ranked:
            return self._named(self.ranked.frequent_pairs(min_count, masked_baskets))
        small_baskets = self.blocks.filter(~F.col("is_large"))
        partner_lists = build_partner_lists(small_baskets)
        pair_count = count_total_pairs(small_baskets)
        if self.large_sizes.isEmpty():
            return count_cooccurrences(partner_lists, pair_count).filter(
                F.col("together") >= min_count
            )

        basket_bits = F.broadcast(_assign_basket_bits(self.large_sizes, masked_baskets))
        entries = lookup_join(
            _explode_blocks(self.blocks.filter("is_large")), basket_bits, ["basket"]
        ).fillna({"bit": 0})
        masks = materialize(
            entries.groupBy("item").agg(F.bit_or("bit").alias("mask")), "masks"
        )
        if masks.count() <= BROADCAST_MASKS:
            masks = F.broadcast(masks)
        large_partner_lists, large_pair_count = self._met_in_large(
            lookup_join(entries, masks, ["item"]), min_count
        )
        pairs = count_cooccurrences(
            partner_lists.unionByName(large_partner_lists),
            pair_count + large_pair_count,
        )
        pairs = lookup_join(pairs, masks.toDF("item_b", "mask_b"), ["item_b"])
        pairs = pairs.filter(
            F.col("together") + F.zeroifnull(F.bit_count("mask_b")) >= min_count
        )
        pairs = lookup_join(pairs, masks.toDF("item_a", "mask_a"), ["item_a"])
        support = F.col("together") + F.zeroifnull(
            F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
        )
        return pairs.select("item_a", "item_b", support.alias("together")).filter(
            F.col("together") >= min_count
        )

    def _named(self, pairs: DataFrame) -> DataFrame:
        """Decode pairs of ranks to the original items, ordered so that item_a < item_b."""
        for side in "ab":
            pairs = lookup_join(
                pairs, self.ranks.toDF(side, f"item_{side}"), [f"item_{side}"]
            )
        return pairs.select(
            F.least("a", "b").alias("item_a"),
            F.greatest("a", "b").alias("item_b"),
            "together",
        )

    def _met_in_large(
        self, entries: DataFrame, min_count: int
    ) -> tuple[DataFrame, int]:
        """Return the partner lists for large baskets and the number of pairs they contain.

        Pairs from a masked basket get a count of 0, since the bitmask already accounts for them.
        """
        bit, size = F.col("bit"), F.col("row_count")
        larger_basket_count = F.bit_count(F.col("mask").bitwiseAND(bit - 1))
        candidates = materialize(
            entries.filter((bit == 0) | (larger_basket_count >= min_count - 1)),
            "meeting",
        )
        sizes = key_counts(candidates, ["basket"])
        left = candidates.select(
            "basket",
            F.col("item").alias("item_b"),
            (bit == 0).cast("int").alias("together"),
        )
        right = _build_item_blocks(candidates, sizes, self.block_items).select(
            "basket", "items"
        )
        partners = F.filter("items", lambda item: item < F.col("item_b")).alias(
            "partners"
        )
        partner_lists = tiled_join(left, right, ["basket"], self.block_items).select(
            "item_b", partners, "together"
        )
        return (
            partner_lists,
            sizes.agg(F.zeroifnull(F.sum(size * (size - 1)))).first()[0] // 2,
        )

    def frequent_itemsets(self, min_count: int) -> DataFrame:
        """Return every itemset found in at least `min_count` baskets, as sorted `items` with a basket_count.

        Each pass extends the itemsets by one item. It operates on (prefix, tail) rows: a frequent itemset in a
        basket, and the basket's later items that can still extend it. Tails contain only frequent items, of which
        there are at most entries / `min_count`, and identical rows are aggregated. MLlib's FP-growth would instead
        build a tree per task, which cannot spill to disk.
        """
        is_frequent = F.col("basket_count") >= min_count
        support = F.sum("basket_count").alias("basket_count")
        singletons = self.item_counts.filter(is_frequent)
        itemsets = [singletons.select(F.array("item").alias("items"), "basket_count")]
        projections = (
            lookup_join(
                _explode_blocks(self.blocks),
                materialize(singletons.select("item"), "items"),
                ["item"],
                "left_semi",
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("tail"))
            .select(
                F.slice("tail", 1, 0).alias("prefix"),
                "tail",
                F.lit(1).alias("basket_count"),
            )
        )
        checkpoint = projections
        while True:
            projections = (
                projections.filter(F.size("tail") > 1)
                .groupBy("prefix", "tail")
                .agg(support)
            )
            projections = materialize(projections, "holdings")
            release(checkpoint)
            checkpoint = projections
            if projections.isEmpty():
                return union_by_name(itemsets)
            candidates = projections.select(
                "*", F.posexplode("tail").alias("place", "item")
            ).select(
                _extended_prefix().alias("prefix"),
                _items_after_position("tail").alias("tail"),
                "basket_count",
            )
            extended = (
                candidates.withColumn("item", F.explode("tail"))
                .groupBy("prefix", "item")
                .agg(support)
            )
            extended = materialize(extended.filter(is_frequent), "itemsets")
            itemsets.append(
                extended.select(_extended_prefix().alias("items"), "basket_count")
            )
            extensions = extended.groupBy("prefix").agg(
                F.collect_list("item").alias("extensions")
            )
            projections = lookup_join(
                candidates,
                extensions.filter(F.size("extensions") > 1),
                ["prefix"],
                "inner",
            )
            projections = projections.withColumn(
                "tail", F.array_intersect("tail", "extensions")
            )


def _build_item_blocks(
    entries: DataFrame, large_sizes: DataFrame, block_items: int
) -> DataFrame:
    block = F.pmod(F.xxhash64("item"), F.ceil(F.col("row_count") / block_items)).alias(
        "block"
    )
    blocks = (
        lookup_join(entries, large_sizes, ["basket"])
        .groupBy("basket", block)
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("basket", F.col("block").isNotNull().alias("is_large"), "items")
    )
    return materialize(blocks, "baskets")


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select("basket", F.explode("items").alias("item"))


def _items_after_position(items_col: str) -> Column:
    return F.slice(items_col, F.col("place") + 2, F.size(items_col))


def _extended_prefix() -> Column:
    return F.array_append("prefix", F.col("item"))


def _assign_basket_bits(sizes: DataFrame, num_baskets: int) -> DataFrame:
    """Assign a unique bit to each of the `num_baskets` largest baskets. Larger baskets get lower bits."""
    sort_key = F.struct((-F.col("row_count")).alias("negated"), "basket").alias("rank")
    largest = sizes.select(sort_key).orderBy("rank").limit(num_baskets)
    ranked = largest.select(
        F.posexplode(F.sort_array(F.collect_list("rank"))).alias("place", "rank")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))
    return ranked.select("rank.basket", bit.alias("bit"))
