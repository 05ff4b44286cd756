"""What the vector searches share: usable rows, bounded tiles of candidates and queries, and running top-k lists."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.operators.joins import get_shuffle_partitions
from tillstar.operators.rows import first_per_key, top_n_per_key


@dataclass(frozen=True)
class TileConfig:
    """A task holds about `shard_rows` candidates and `block_rows` queries at a time.

    A shard is shuffled once for each block and a block once for each shard, so square tiles move the fewest rows.
    """

    shard_rows: int = 16_384
    block_rows: int = 16_384


def get_valid_vectors(rows: DataFrame, allow_zero: bool = True) -> DataFrame:
    """(vec_id, vector) in double precision, one row per id: the least vector if the id repeats.

    Rows whose `vec_id` or `embedding` is null, or that hold a null or non-finite component, are left out.
    """
    vector = F.col("vector")
    usable = F.col("vec_id").isNotNull() & F.forall(
        vector, lambda component: F.abs(component) < float("inf")
    )
    if not allow_zero:
        usable &= F.exists(vector, lambda component: component != 0)
    vectors = rows.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return first_per_key(vectors.where(usable), ["vec_id"], ["vector"])


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros or cut to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


class TopKCandidates:
    """The best `k` candidates so far of each query: the higher score first, then the smaller id.

    A list starts out full of its query's floor, a score and id to beat. So its last place is always what the next
    candidate has to beat, and what is left of the floor is dropped in the end.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        k: int,
        floor: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.query_ids, self.k = query_ids, k
        self._floor = floor or (np.full(len(query_ids), -np.inf), query_ids)
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1) for values in self._floor
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer candidate `ids[i]` with `scores[i]` to the query in `rows[i]`. No query takes itself."""
        last_scores = self.scores[rows, -1]
        last_ids = self.ids[rows, -1]
        better = (
            (scores > last_scores) | (scores == last_scores) & (ids < last_ids)
        ) & (ids != self.query_ids[rows])
        touched = np.flatnonzero(np.bincount(rows[better]))
        rows = np.concatenate([np.repeat(touched, self.k), rows[better]])
        ids = np.concatenate([self.ids[touched].ravel(), ids[better]])
        scores = np.concatenate([self.scores[touched].ravel(), scores[better]])
        order = np.lexsort((ids, -scores, rows))
        kept = order[np.searchsorted(rows[order], touched)[:, None] + np.arange(self.k)]
        self.ids[touched], self.scores[touched] = ids[kept], scores[kept]

    def table(self) -> pa.Table:
        rows, places = np.nonzero(self.ids != self._floor[1][:, None])
        return pa.table(
            {
                "query_id": self.query_ids[rows],
                "vec_id": self.ids[rows, places],
                "score": self.scores[rows, places],
            }
        )


def search_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], TopKCandidates],
    tiling: TileConfig,
    score_type: str = "double",
) -> DataFrame:
    """(query_id, vec_id, score) from `search`, which sees every query with every candidate of the same `part`.

    There are few parts, of any size. Each is cut into a grid of shards and blocks by id, so copies of one vector
    spread like other rows. Both inputs are read twice and should be stored tables.
    """

    def lanes(rows: DataFrame, most: int) -> Column:
        sizes = dict(rows.groupBy("part").count().collect())
        counts = [
            -(-sizes.get(part, 1) // most) for part in range(max(sizes, default=0) + 1)
        ]
        return F.coalesce(F.get(F.lit(np.array(counts, np.int64)), "part"), F.lit(1))

    def tiled(
        rows: DataFrame, own: str, own_lanes: Column, other: str, other_lanes: Column
    ) -> GroupedData:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_lanes))
        rows = rows.withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), other_lanes - 1))
        )
        # Tiles are small and costly, so the task count is fixed and not left to their bytes.
        return rows.repartition(
            get_shuffle_partitions(rows), "part", "shard", "block"
        ).groupBy("part", "shard", "block")

    schema = StructType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    nothing = to_arrow_schema(schema).empty_table()

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search(shard, block).table() if len(shard) and len(block) else nothing

    shards = lanes(candidates, tiling.shard_rows)
    blocks = lanes(queries, tiling.block_rows)
    searchable = tiled(candidates, "shard", shards, "block", blocks)
    asking = tiled(queries, "block", blocks, "shard", shards)
    return searchable.cogroup(asking).applyInArrow(searched, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) for the best `k` of what was found for each query."""
    best = top_n_per_key(found, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")
