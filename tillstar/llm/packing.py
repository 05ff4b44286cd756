"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Duplicate texts must not share a sequence, since the model could simply copy the earlier one, and
some sources should not be mixed. Pieces are hash-partitioned into groups of bounded size, and each group is packed
independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.documents import replicate_rows
from tillstar.operators.joins import get_shuffle_partitions
from tillstar.storage import materialize

GROUP_PIECES = 4096

# Clusters with at least this many pieces in a group are packed first. They need one bin per piece anyway, and the
# remaining pieces can then fill those bins.
CROWD_PIECES = 16


@dataclass(frozen=True)
class BinConstraints:
    """Per-bin limits: `capacity` units, at most `max_sources` sources, and never both sources of a pair in `apart`."""

    capacity: int
    max_sources: int | None = None
    apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources is not None and self.max_sources < 1:
            raise ValueError("A bin must hold at least one unit and one source.")


def best_fit(
    pieces: Sequence[tuple[int, Hashable, Hashable]], constraints: BinConstraints
) -> list[tuple[int, int]]:
    """Pack (length, source, cluster) pieces in the given order and return the (bin index, offset) of each.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in two bitmaps. The search
    starts at the first bin with enough capacity and scans forward until it finds a compatible one.
    """
    source_bits = {
        source: 1 << bit
        for bit, source in enumerate({source: None for _, source, _ in pieces})
    }
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in constraints.apart:
        if source_a in conflict_masks and source_b in conflict_masks:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]
    # A cluster with a single piece cannot conflict and gets no bit, which keeps the bitmaps short.
    multi_piece_clusters = (
        cluster
        for cluster, size in _count_pieces_by_cluster(pieces).items()
        if size > 1
    )
    cluster_bits = {
        cluster: 1 << bit for bit, cluster in enumerate(multi_piece_clusters)
    }
    max_sources = constraints.max_sources or len(source_bits)

    bins: list[tuple[int, int, int, int]] = []
    # Defer reinserting bins during a run of pieces from one cluster; otherwise each piece would scan past them all.
    deferred_bins: list[tuple[int, int, int, int]] = []
    placements = []
    num_bins = 0
    previous_cluster_bit = 0
    for length, source, cluster in pieces:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        conflict_mask = conflict_masks[source]
        while deferred_bins and not cluster_bit & previous_cluster_bit:
            insort(bins, deferred_bins.pop())
        for position in range(bisect_left(bins, (length,)), len(bins)):
            remaining_capacity, bin_index, source_mask, cluster_mask = bins[position]
            conflicts = cluster_mask & cluster_bit or source_mask & conflict_mask
            if not conflicts and (source_mask | source_bit).bit_count() <= max_sources:
                del bins[position]
                break
        else:
            remaining_capacity = constraints.capacity
            bin_index = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        placements.append((bin_index, constraints.capacity - remaining_capacity))
        deferred_bins.append(
            (
                remaining_capacity - length,
                bin_index,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
        )
        previous_cluster_bit = cluster_bit
    return placements


def pack_documents(
    items_df: DataFrame, constraints: BinConstraints, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Pack every (doc_id, size, source, cluster) row in full, with at most one piece per cluster in each bin.

    Returns one row per piece: (doc_id, source, cluster, copy, start, length, bin_id, bin_offset). `start` is the
    piece's offset in its document, and `copy` numbers duplicate rows from 0. Large clusters and longer pieces are
    packed first; ties between bins go to the one opened earliest. Bin ids are not consecutive. The result does not
    depend on input order or partitioning.

    A null cluster never conflicts, and a null source or id is treated as a regular value. A size that is null or
    below 1 produces one zero-length piece with no bin. Other columns are ignored, and empty input gives empty output.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    counts_df = materialize(
        items_df.groupBy("doc_id", "source", "cluster", size.alias("size")).count(),
        "items",
    )
    last_piece_index = F.expr(f"greatest(size - 1, 0) div {constraints.capacity}")
    num_pieces = (
        counts_df.agg(F.sum(F.col("count") * (last_piece_index + 1))).first()[0] or 0
    )
    num_groups = max(-(-num_pieces // group_pieces), 1)

    key_columns = ["cluster", "source", "doc_id", "size", "copy", "start"]
    pieces_df = (
        replicate_rows(counts_df)
        .withColumn(
            "piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece_index))
        )
        .withColumn("start", F.col("piece") * constraints.capacity)
        .select(
            *key_columns,
            F.least(F.col("size") - F.col("start"), F.lit(constraints.capacity)).alias(
                "length"
            ),
            F.pmod(F.xxhash64(*key_columns), F.lit(num_groups)).alias("group"),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_columns)]
        )
        rows = list(
            zip(*(group[name].to_pylist() for name in ("length", "source", "cluster")))
        )
        cluster_sizes = _count_pieces_by_cluster(rows)
        group_id = group["group"][0].as_py()
        packing_order = [i for i, (length, _, _) in enumerate(rows) if length]
        packing_order.sort(key=lambda i: cluster_sizes[rows[i][2]] < CROWD_PIECES)
        bin_ids = [None] * len(rows)
        offsets = [None] * len(rows)
        for i, (bin_index, offset) in zip(
            packing_order, best_fit([rows[i] for i in packing_order], constraints)
        ):
            bin_ids[i], offsets[i] = group_id + bin_index * num_groups, offset
        group = group.append_column("bin_id", pa.array(bin_ids, pa.int64()))
        return group.append_column("bin_offset", pa.array(offsets, pa.int64()))

    schema = StructType(
        [*pieces_df.schema, *StructType.fromDDL("bin_id bigint, bin_offset bigint")]
    )
    packed_df = (
        pieces_df.repartition(get_shuffle_partitions(items_df), "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    return packed_df.select(
        "doc_id", "source", "cluster", "copy", "start", "length", "bin_id", "bin_offset"
    )


def _count_pieces_by_cluster(
    pieces: Sequence[tuple[int, Hashable, Hashable]],
) -> Counter:
    return Counter(cluster for _, _, cluster in pieces if cluster is not None)
