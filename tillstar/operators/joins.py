"""Skew-tolerant joins. None forces a broadcast; Spark decides that from size statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import all_of, drop_missing
from tillstar.storage import materialize

TILE_ROWS = 512

# Number of narrow rows a task can group or sort without spilling.
ROWS_PER_TASK = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | bool = True,
) -> DataFrame:
    """Null-safe join `df` to a `lookup_df` with one or a few rows per key. `where` is an extra join condition.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle
    and nothing downstream depends on the join's partitioning. A plain join adjacent to an aggregation on the same
    key meets neither condition. A null-safe join shuffles on its own key expressions and meets both.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), keys_match & where, how).drop(
        *aliases.values()
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Run a left `lookup_join` with each key salted across `num_salts` tasks, for streaming queries without AQE.

    The salt comes from the input partition ID, so it also distributes identical rows and is stable across retries.
    The replicated `lookup_df` is materialized once, so every micro-batch reuses it and Spark knows its size.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = materialize(
        lookup_df.withColumn("_salt", _explode_salts(F.lit(num_salts))), "salted"
    )
    return lookup_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def flag_orphans(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Set `flag_col` on rows whose `key` is missing from `parent`. Null keys are valid, as with SQL foreign keys."""
    parent_keys = (
        drop_missing(parent, [key])
        .select(key)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return (
        lookup_join(df, parent_keys, [key])
        .withColumn(flag_col, is_orphan)
        .drop("_known")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join that balances both input and output rows across tasks.

    A key with more than `tile_rows` rows on either side is split into a grid of tiles with about that many rows
    per side, and each tile is joined independently. All other keys use a single tile and are not replicated.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_down"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_across"),
        )
        .filter(F.greatest("_down", "_across") > 1)
    )
    grid_sizes = materialize(grid_sizes, "grids")
    grid_rows = F.greatest("_down", F.lit(1))
    grid_cols = F.greatest("_across", F.lit(1))
    tile_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left)
    left_tiles = (
        lookup_join(left, grid_sizes, keys)
        .select(
            *left.columns,
            _hash_salt(left.columns, grid_rows).alias("_row"),
            _explode_salts(grid_cols).alias("_column"),
        )
        .repartition(num_partitions, *tile_keys)
    )
    right_tiles = (
        lookup_join(right, grid_sizes, keys)
        .select(
            *right.columns,
            _explode_salts(grid_rows).alias("_row"),
            _hash_salt(right.columns, grid_cols).alias("_column"),
        )
        .repartition(num_partitions, *tile_keys)
    )
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_row", "_column")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE from coalescing small inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_workload(
    df: DataFrame, keys: Sequence[str], expanded_rows: int
) -> DataFrame:
    """Repartition by `keys`, sized for the `expanded_rows` that `df` will produce. Grouping by `keys` is then local."""
    return df.repartition(
        max(get_shuffle_partitions(df), expanded_rows // ROWS_PER_TASK), *keys
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the number of concurrent tasks. Using more tasks would only shuffle more partial aggregates."""
    return df.sparkSession.sparkContext.defaultParallelism


def hash_partition_id(key: str, num_partitions: int) -> Column:
    """Return a partition ID for `repartitionById`. It is non-nullable, so joins do not add a null filter on it."""
    return F.coalesce(_hash_salt([key], F.lit(num_partitions)).cast("int"), F.lit(0))


def _hash_salt(columns: Sequence[str], num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
