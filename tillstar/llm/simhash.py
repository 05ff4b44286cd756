"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search with pigeonring filtering.

The 64 bits are split into a ring of segments. If two fingerprints differ in at most d bits, some segment starts a
chain whose every prefix differs in no more than its proportional share of d (Qin and Xiao, "Pigeonring: A Principle
for Faster Thresholded Similarity Search", 2018). The first segments of each chain form the shuffle key, and the
rest prune the candidate pairs that share a key before the full Hamming distance check.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.documents import annotate, fetch_documents, row_key
from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import lookup_join, get_shuffle_partitions
from tillstar.operators.rows import first_per_key
from tillstar.storage import materialize, release

BITS = 64
HASH_SEED = 42

# The key length grows until a bucket is expected to hold at most this many unrelated fingerprints.
BUCKET_ROWS = 64
# Skewed buckets, such as those with many near duplicates, are salted into sub-buckets (lanes) of about this size.
LANE_ROWS = 1024

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of `text`: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split into words on ASCII whitespace. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digest_batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


@dataclass(frozen=True)
class SegmentRing:
    """A ring of `max_distance + 1` fingerprint segments, in which a chain of n segments may differ in n - 1 bits."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"The distance must be from 0 to {BITS // 2 - 1} bits.")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain_mask(self, start: int, length: int) -> int:
        return sum(self._half_mask(2 * start + half) for half in range(2 * length))

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any chain of `length` within its budgets matches under some mask.

        The chain's n-th differing bit lies at least n segments after the start and affects one half segment.
        Each mask excludes one possible set of mismatched half segments.
        """
        mismatch_sets = [
            halves
            for halves in combinations(range(2, 2 * length), length - 1)
            if all(half // 2 >= rank for rank, half in enumerate(halves, 1))
        ]
        return [
            (
                start,
                self.chain_mask(start, length)
                - sum(self._half_mask(2 * start + half) for half in halves),
            )
            for start in range(self.segments)
            for halves in mismatch_sets
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Choose the number of segments in the key. This trades shuffle size for comparisons; results are the same."""
        for length in (2, 3):
            if num_fingerprints <= BUCKET_ROWS * 2 ** (
                (length + 1) * BITS / (2 * self.segments)
            ):
                return min(length, self.segments)
        return min(4, self.segments)

    def _half_mask(self, half: int) -> int:
        num_halves = 2 * self.segments
        return (1 << BITS * (half % num_halves + 1) // num_halves) - (
            1 << BITS * (half % num_halves) // num_halves
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near duplicates and return (doc_id, fingerprint, component_id) for every row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    minimum id in the connected component. Null text is treated as empty, and all texts without words form one group.
    Duplicate rows are preserved. Rows with null ids are matched as usual; `component_id` is null only if every id in
    the group is null. Other columns are ignored.
    """
    members_df = _assign_components(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id (nulls last) in each of the `near_duplicate_groups`.

    Ties on id are broken deterministically. All columns are preserved.
    """
    members_df = _assign_components(
        docs.select("text", row_key().alias("row_key")), shingle_words, max_distance
    )
    canonical_keys_df = first_per_key(
        members_df, ["root"], ["row_key.doc_id", "row_key.content"]
    ).select("row_key")
    return fetch_documents(docs, row_key(), canonical_keys_df).select("document.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    lane_rows: int = LANE_ROWS,
    key_length: int | None = None,
    max_lanes: int | None = None,
) -> DataFrame:
    """Return (node, neighbour) edges that connect distinct `fingerprint` values into near-duplicate groups.

    The connected components are the same as if all pairs within `max_distance` were linked. Each task emits a
    spanning forest of its matches, so the edge count is never quadratic in group size. Buckets with more than
    `max_lanes` lanes are linked through midpoints at a fixed cost per fingerprint, which also avoids quadratic work.
    `lane_rows`, `key_length` and `max_lanes` affect only the execution plan.
    """
    ring = SegmentRing(max_distance)
    key_length = key_length or ring.key_length(fingerprints_df.count())
    bucket_keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(F.lit(mask_index), _mask_fingerprint(mask)).alias("bucket"),
        )
        for mask_index, (start, mask) in enumerate(ring.key_masks(key_length))
    ]
    bucketed_df = fingerprints_df.select("fingerprint", F.inline(F.array(*bucket_keys)))
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / lane_rows).alias("lanes"))
        .filter("lanes > 2")
    )
    skewed_buckets_df = materialize(skewed_buckets_df, "crowded")
    num_midpoints = sum(
        comb(BITS, num_flips) for num_flips in range((max_distance + 1) // 2 + 1)
    )
    max_lanes = max(max_lanes or num_midpoints // len(bucket_keys), 2)
    oversized_df = lookup_join(
        bucketed_df,
        skewed_buckets_df.filter(F.col("lanes") > max_lanes),
        ["bucket"],
        "left_semi",
    )

    # Each pair of lanes in a skewed bucket is compared in its own tile. Any other bucket is a single tile.
    num_lanes = F.coalesce("lanes", F.lit(2))
    lane = F.pmod(F.xxhash64("fingerprint"), num_lanes)
    paired_lane = F.pmod(lane + F.col("step"), num_lanes)
    tile_id = F.xxhash64(
        "bucket", F.least(lane, paired_lane), F.greatest(lane, paired_lane)
    )
    tiles_df = (
        lookup_join(bucketed_df, skewed_buckets_df, ["bucket"])
        .filter(num_lanes <= max_lanes)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1).cast("bigint"), num_lanes - 1))
        )
        .select(tile_id.alias("tile"), "start", "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints_df), "tile")
        .sortWithinPartitions("tile")
    )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, ring, key_length)
            for batch in _rebatch_by_tile(batches)
        )

    edges_df = tiles_df.mapInArrow(build_forests, "node bigint, neighbour bigint")
    return edges_df.union(
        _link_by_midpoints(oversized_df.select("fingerprint").distinct(), max_distance)
    )


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through shared midpoints, without pairwise comparisons.

    Two fingerprints are within `max_distance` if and only if some midpoint is within half that distance of both,
    rounded up for one and down for the other. Each fingerprint is exploded into all its midpoints and linked to the
    minimum fingerprint within the rounded-down radius of each. Skew is bounded, as a midpoint has no more rows than
    a fingerprint has midpoints: 2,081 for a distance of 4.
    """
    midpoints_df = fingerprints_df.select(
        "fingerprint", F.col("fingerprint").alias("midpoint"), F.lit(BITS).alias("bit")
    )
    for _ in range((max_distance + 1) // 2):
        midpoints_df = midpoints_df.withColumn(
            "bit", F.expr("explode(sequence(-1, greatest(bit - 1, -1)))")
        )
        midpoints_df = midpoints_df.withColumn(
            "midpoint", F.expr("if(bit < 0, midpoint, midpoint ^ shiftleft(1L, bit))")
        )
    nearby_fingerprint = F.when(
        F.expr("bit_count(fingerprint ^ midpoint)") <= max_distance // 2,
        F.col("fingerprint"),
    )
    edges_df = midpoints_df.select(
        "fingerprint", F.min(nearby_fingerprint).over(Window.partitionBy("midpoint"))
    ).toDF("node", "neighbour")
    return edges_df.filter("node <> neighbour")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace `text` with `fingerprint` and add `root`, the minimum fingerprint in the row's connected component."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprinted_df = annotate(
        docs,
        lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
        "fingerprint bigint",
    )
    fingerprinted_df = materialize(fingerprinted_df.drop("text"), "fingerprints")
    distinct_df = materialize(
        fingerprinted_df.select("fingerprint").distinct(), "distinct"
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))
    members_df = lookup_join(
        fingerprinted_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    release(fingerprinted_df, distinct_df)
    return members_df


def _mask_fingerprint(mask: int) -> Column:
    return F.col("fingerprint").bitwiseAND(
        F.lit(int(np.uint64(mask).view(np.int64))).cast("bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined_batch = pa.concat_batches([*pending, batch])
        tile_ids = combined_batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield combined_batch.slice(0, last_tile_start)
        pending = [combined_batch.slice(last_tile_start)]
    yield from pending


def _build_spanning_forest(
    batch: pa.RecordBatch, ring: SegmentRing, key_length: int
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the matching fingerprints in a batch.

    Each row is compared with the later rows in its tile at increasing offsets, vectorized across all tiles.
    """
    tile_ids, chain_starts, fingerprints = (
        column.to_numpy() for column in batch.columns
    )
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(unique_fingerprints))
    # The longest chain covers the whole ring, so it serves as the full Hamming distance check.
    chains = [
        (
            np.array(
                [ring.chain_mask(start, length) for start in range(ring.segments)],
                np.uint64,
            ),
            ring.budget(length),
        )
        for length in range(key_length, ring.segments + 1)
    ]
    rows = np.arange(len(tile_ids))
    remaining_in_tile = np.searchsorted(tile_ids, tile_ids, side="right") - rows - 1
    for offset in count(1):
        rows = rows[remaining_in_tile[rows] >= offset]
        if not len(rows):
            break
        candidates = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[chain_starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        roots = _union_sets(roots, nodes[candidates], nodes[candidates + offset])
    non_root_nodes = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return pa.record_batch(
        {
            "node": unique_fingerprints[non_root_nodes],
            "neighbour": unique_fingerprints[roots[non_root_nodes]],
        }
    )


def _union_sets(
    roots: np.ndarray, left: Sequence[int], right: Sequence[int]
) -> np.ndarray:
    """Merge the sets of each (left, right) pair using union-find with path compression.

    On both input and output, `roots` maps every node directly to the minimum node in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left][is_disjoint]
        right = roots[right][is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
