"""Iterative graph algorithms on edge tables. Neighbours are only aggregated, so high-degree nodes do not cause skew."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import get_parallelism, hash_partition_id, lookup_join
from tillstar.storage import cached, materialize, release

CHECKPOINT_INTERVAL = 5
LINKS_PER_ROW = 256

# Maximum number of scores to broadcast (16 bytes per node). Above this, they are shuffled to the tiles that need them.
BROADCAST_NODES = 500_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (node, neighbour, ...) edge and its reverse in a single pass."""
    other_cols = [name for name in edges.columns if name not in ("node", "neighbour")]
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)), *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for undirected (node, neighbour) edges, where root is the component's smallest node.

    Root nodes have no row of their own. This is the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the
    path length, and the edge count never increases.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    oriented_edges = edges.filter(node != neighbour).select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("neighbour"),
    )
    oriented_edges = materialize(oriented_edges.distinct(), "edges")
    while not _is_star_forest(oriented_edges):
        previous = oriented_edges
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges)).distinct(), "edges"
        )
        release(previous)
    return oriented_edges.withColumnRenamed("neighbour", "root")


def _min_neighbours(oriented_edges: DataFrame) -> DataFrame:
    return oriented_edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(oriented_edges).withColumnRenamed(
        "node", "neighbour"
    )
    joined = lookup_join(oriented_edges, min_neighbours, ["neighbour"])
    return joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    joined = lookup_join(oriented_edges, _min_neighbours(oriented_edges), ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("neighbour"))


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        symmetrize_edges(oriented_edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_row: int = LINKS_PER_ROW,
) -> DataFrame:
    """Compute PageRank as (node, neighbour_count, score) from undirected (node, neighbour, weight) edges.

    Each edge must appear once. Links are partitioned once into a 2D grid with one tile per core, hashing nodes to
    grid rows and neighbours to grid columns. Each iteration replicates a node's score across one grid row and
    aggregates its contributions from one grid column. Within a tile, links are packed into rows of `links_per_row`,
    so the join processes about one row per node rather than per edge. Integer node IDs are the most efficient.
    """
    grid_rows = math.isqrt(get_parallelism(edges))
    grid_cols = get_parallelism(edges) // grid_rows

    def partition_by_tile(df: DataFrame, grid_col: Column) -> DataFrame:
        df = df.withColumn("tile", grid_col).withColumn(
            "tile", hash_partition_id("node", grid_rows) * grid_cols + F.col("tile")
        )
        return df.repartitionById(grid_rows * grid_cols, "tile")

    chunk_id = F.ceil(
        F.row_number().over(Window.partitionBy("node", "tile").orderBy("neighbour"))
        / links_per_row
    )
    adjacency_lists = (
        partition_by_tile(
            symmetrize_edges(edges), hash_partition_id("neighbour", grid_cols)
        )
        .withColumn("piece", chunk_id)
        .groupBy("node", "tile", "piece")
        .agg(F.collect_list(F.struct("neighbour", "weight")).alias("links"))
        .select("node", "tile", "links.neighbour", "links.weight")
    )
    with cached(adjacency_lists) as links:
        nodes = materialize(
            _aggregate_incoming_links(links, F.count("*").alias("neighbour_count")),
            "nodes",
        )
        node_count = max(nodes.count(), 1)
        score = (1 - damping) / node_count + damping * F.sum(
            F.col("share") * F.col("weight")
        )
        scores = checkpoint = nodes.withColumn("score", F.lit(1 / node_count))
        for iteration in range(1, iterations + 1):
            shares = scores.select(
                "node", (F.col("score") / F.col("total")).alias("share")
            )
            if node_count <= BROADCAST_NODES:
                contributions = lookup_join(links, F.broadcast(shares), ["node"])
            else:
                shares = partition_by_tile(
                    shares, F.explode(F.lit(list(range(grid_cols))))
                ).withColumnRenamed("tile", "home")
                contributions = lookup_join(
                    links,
                    shares.hint("shuffle_hash"),
                    ["node"],
                    where=F.col("tile") == F.col("home"),
                )
            scores = _aggregate_incoming_links(contributions, score.alias("score"))
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
                release(checkpoint)
                checkpoint = scores
    return lookup_join(nodes, scores, ["node"]).select(
        "node", "neighbour_count", "score"
    )


def _aggregate_incoming_links(links: DataFrame, agg_expr: Column) -> DataFrame:
    """Explode the adjacency lists and compute the total weight and `agg_expr` over each node's incoming links."""
    exploded = links.select(
        *links.drop("neighbour", "weight").columns,
        F.inline(F.arrays_zip("neighbour", "weight")),
    )
    return exploded.groupBy(F.col("neighbour").alias("node")).agg(
        F.sum("weight").alias("total"), agg_expr
    )
