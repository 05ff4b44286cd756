"""Mix sources according to target weights, using only DataFrame operations.

Each source's documents are randomly ordered and repeated as needed to form a stream of the target length. Streams are
divided into blocks, and a hypergeometric splitting tree allocates the exact block quotas across the output shards.
Each shard draws its own permuted blocks and shuffles their documents, which avoids a global sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import fetch_documents, replicate_rows, row_key, word_count
from tillstar.llm.hypergeometric import split_quotas
from tillstar.operators.joins import lookup_join
from tillstar.operators.scans import Ordered, total
from tillstar.storage import materialize

# The sources table is broadcast, and the root of the splitting tree holds all sources in one row.
MAX_SOURCES = 50_000

# Primes above 2^32. No 64-bit integer is a multiple of both, so one of them permutes any range by modular multiplication.
_PRIMES = (4_294_967_311, 11_400_714_833)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The word budget is `share` times the total word count, with each source capped at `max_epochs`.

    A shard has at most `shard_blocks` blocks of `block_words` words; a document belongs to the block it starts in.
    The last document of a source is truncated to meet the target exactly. With `whole_documents`, it is instead
    included in full if at least half of it fits, and dropped otherwise.
    """

    share: float = 1.0
    max_epochs: float = 1.0
    whole_documents: bool = False
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.share, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "Shares and epochs cannot be negative, and blocks and shards cannot be empty."
            )


@dataclass(frozen=True)
class MixPlan:
    """Per-source targets and document placements for a mix.

    `sources` has columns (source, weight, source_size, target). `placements` has one row per document occurrence:
    (row_key, copy, source, size, epoch, taken, shard, position), where `taken` is the number of leading words used.
    """

    sources: DataFrame
    placements: DataFrame


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize a (row_key, source, size, copy) row per document, so planning a mix scans the texts only once.

    Duplicate rows share a `row_key` and are distinguished by `copy`.
    """
    sizes = docs.select(
        row_key("source").alias("row_key"), "source", word_count().alias("size")
    )
    return materialize(replicate_rows(sizes.groupBy(*sizes.columns).count()), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources in code point order, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in weights])[index])
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from the output of `compute_document_sizes` and the (source, weight) rows of `weights`.

    The word budget is allocated by weight. Sources are capped at `max_epochs`, and the excess is redistributed until
    none exceeds its cap. Null is treated as a regular source. Sources without a positive, finite weight contribute
    nothing, and multiple weights for a source are summed. Documents without words are skipped, duplicate rows count as
    separate documents, and empty input gives an empty mix. The result depends on the seed, but not on input order or
    partitioning.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals"
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing."
        )
    sources = _allocate_source_targets(totals, weights, config).withColumn(
        "quota", F.floor(F.col("target") + 0.5)
    )
    sources = materialize(
        sources.withColumn("blocks", _ceil_div("quota", config.block_words)), "sources"
    )
    num_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    shard_quotas = split_quotas(
        sources, num_blocks, max(-(-num_blocks // config.shard_blocks), 1), config.seed
    )

    occurrences = _expand_document_occurrences(sizes, F.broadcast(sources), config)
    placements = occurrences.join(
        _assign_blocks_to_shards(shard_quotas, F.broadcast(sources), config.seed).hint(
            "merge"
        ),
        ["source_no", "block"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "source_no", "at"), "source_no", "at"
    )
    placements = placements.withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    return MixPlan(
        sources.select("source", "weight", "source_size", "target"),
        placements.select(
            "row_key", "copy", "source", "size", "epoch", "taken", "shard", "position"
        ),
    )


def get_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the full `docs` row for each placement, partitioned by shard and sorted by shuffled position.

    All columns are unchanged. Texts are not truncated, so this suits plans built with `whole_documents`.
    """
    mixed_docs = fetch_documents(
        docs, row_key("source"), plan.placements.select("row_key", "shard", "position")
    )
    return (
        mixed_docs.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def _ceil_div(col_name: str, divisor: int) -> Column:
    return F.expr(f"({col_name} + {divisor - 1}) div {divisor}")


def _allocate_source_targets(
    totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate word targets by water-filling: every source gets the same words per unit of weight, up to its cap.

    With sources sorted in saturation order, assuming that the first n are capped gives a lower bound on the water
    level. The bound is exact for some n, so the true level is the maximum over all n.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    valid_weights = weights.select("source", weight.cast("double")).filter(
        (weight > 0) & (weight < float("inf"))
    )
    sources = lookup_join(
        totals,
        valid_weights.groupBy("source").agg(F.sum(weight).alias("weight")),
        ["source"],
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = Window.orderBy(F.try_divide(cap, weight), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(weight > 0, value)).over(preceding_window), F.lit(0.0)
        )

    remaining_words = F.sum("source_size").over(global_window) * float(
        config.share
    ) - sum_preceding(cap)
    level = remaining_words / F.greatest(
        F.sum(weight).over(global_window) - sum_preceding(weight), weight
    )
    return sources.withColumn("level", level).select(
        "source",
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("source")))
        .alias("source_no"),
        F.coalesce(weight, F.lit(0.0)).alias("weight"),
        "source_size",
        F.least(
            cap, F.coalesce(F.max("level").over(global_window) * weight, F.lit(0.0))
        ).alias("target"),
    )


def _expand_document_occurrences(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per occurrence of a document in its source's stream, with its word offset `at` and `block`."""
    hashed_docs = sizes.filter("size > 0").withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "row_key", "copy")
    )
    doc_offsets = (
        Ordered.of(hashed_docs, ["source"], ["lot", "row_key", "copy"])
        .preceding(start=total("size"))
        .rows
    )
    occurrences = (
        lookup_join(doc_offsets, sources, ["source"], "inner")
        .filter("start < quota")
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0L, (quota - 1 - start) div source_size)")),
        )
        .withColumn("at", F.expr("epoch * source_size + start"))
        .withColumn("block", F.expr(f"at div {config.block_words}"))
    )
    if config.whole_documents:
        return occurrences.filter("size <= 2 * (quota - at)").withColumn(
            "taken", F.col("size")
        )
    return occurrences.withColumn("taken", F.expr("least(size, quota - at)"))


def _assign_blocks_to_shards(
    shard_quotas: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return (shard, source_no, block) rows. Draws map one-to-one to blocks, so no block is assigned to two shards."""
    num_blocks = F.col("blocks")
    multiplier = F.when(num_blocks % _PRIMES[0] != 0, _PRIMES[0]).otherwise(_PRIMES[1])
    permuted = F.pmod(
        F.col("draw").cast("decimal(19,0)") * multiplier
        + F.xxhash64(F.lit(seed), "source_no"),
        num_blocks,
    )
    draws = shard_quotas.withColumn(
        "draw", F.explode(F.expr("sequence(first, first + count - 1)"))
    )
    return draws.join(sources, "source_no").select(
        "shard", "source_no", permuted.cast("bigint").alias("block")
    )
