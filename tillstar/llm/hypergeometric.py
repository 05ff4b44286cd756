"""Allocate per-source block counts to shards with the same distribution as a full shuffle, in pure Spark SQL.

If all blocks were shuffled and split into shards, the per-source counts in the first half of the shards would be
multivariate hypergeometric, and likewise within each half (Sanders et al., "Efficient Parallel Random Sampling",
2018). Each sample is determined by the seed and its position in this tree, so task retries give the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import get_shuffle_partitions

LEVELS_PER_STAGE = 6


def hypergeometric(
    total: Column,
    successes: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column] = lambda x: x,
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from `total` items containing `successes`.

    The sample is evaluated once and passed to `finish`. Sampling is exact, using the Gumbel-max trick in a single pass
    that accumulates the log ratios of successive probabilities. By Hoeffding's bound, values outside the scanned range
    have a probability below 1e-21.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    radius = 5 * F.sqrt(F.least(successes, draws, total - successes, total - draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, value: Column) -> Column:
        return F.struct(score.alias("height"), value.alias("value"))

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / 2.0**52
        candidate = make_candidate(acc["weight"] - F.log(-F.log(uniform)), value)
        ratio = (
            (successes - value)
            / (value + 1)
            * (draws - value)
            / (total - successes - draws + value + 1)
        )
        return make_state(
            acc["weight"] + F.log(ratio), F.greatest(acc["best"], candidate)
        )

    initial = make_state(F.lit(0.0), make_candidate(F.lit(float("-inf")), lower_bound))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial,
        update_state,
        lambda acc: finish(acc["best"]["value"]),
    )


def split_quotas(
    quotas: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split the (source_no, blocks) `quotas`, which sum to `num_blocks`, across `num_shards` shards.

    Shard sizes differ by at most one block. Returns (shard, source_no, first, count) rows, each assigning a source's
    draws in [first, first + count) to a shard. These ranges cover each quota with no gaps or overlaps. Each tree node
    is one row, with an entry for each source it contains.
    """
    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high + 1, 1)

    def get_block_offset(shard: Column) -> Column:
        return shard * (num_blocks // num_shards) + F.least(
            shard, F.lit(num_blocks % num_shards)
        )

    def make_share(source_no: Column, first: Column, count: Column) -> Column:
        return F.struct(
            source_no.alias("source_no"), first.alias("first"), count.alias("count")
        )

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            remaining_blocks.alias("total"),
            remaining_draws.alias("wanted"),
            counts.alias("taken"),
        )

    def sample_left_count(acc: Column, share: Column) -> Column:
        def update_state(count: Column) -> Column:
            return make_state(
                acc["total"] - share["count"],
                acc["wanted"] - count,
                F.array_append(acc["taken"], count),
            )

        sample_seed = F.xxhash64(F.lit(seed), low, high, share["source_no"])
        return hypergeometric(
            acc["total"], share["count"], acc["wanted"], sample_seed, update_state
        )

    def make_child(
        start: Column, end: Column, split_share: Callable[[Column, Column], Column]
    ) -> Column:
        shares = F.filter(
            F.zip_with("shares", "taken", split_share), lambda share: share["count"] > 0
        )
        return F.struct(start.alias("low"), end.alias("high"), shares.alias("shares"))

    offset = get_block_offset(low)
    initial = make_state(
        get_block_offset(high) - offset,
        get_block_offset(mid) - offset,
        F.array().cast("array<bigint>"),
    )
    # The generator ensures that the samples are evaluated once and shared by both children.
    left_counts = F.explode(
        F.array(F.aggregate("shares", initial, sample_left_count)["taken"])
    )
    children = F.array(
        make_child(
            low,
            mid,
            lambda share, left: make_share(share["source_no"], share["first"], left),
        ),
        make_child(
            mid,
            high,
            lambda share, left: make_share(
                share["source_no"], share["first"] + left, share["count"] - left
            ),
        ),
    )

    zero = F.lit(0).cast("bigint")
    root_shares = F.sort_array(
        F.collect_list(make_share(F.col("source_no"), zero, F.col("blocks")))
    )
    nodes = quotas.filter("blocks > 0").agg(root_shares.alias("shares"))
    nodes = nodes.select(zero.alias("low"), (zero + num_shards).alias("high"), "shares")
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("taken", left_counts)
            .select(F.inline_outer(children))
            .filter(low < high)
        )
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(quotas), "low")
    return nodes.select(low.alias("shard"), F.inline("shares"))
