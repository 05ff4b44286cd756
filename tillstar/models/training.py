"""Shared training utilities: time-based train/test splits and deterministic input for MLlib."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of
from tillstar.lines import is_sale
from tillstar.storage import cached

SEED = 7
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def last_purchase_day(orders: DataFrame) -> date:
    """Return the latest purchase date, or an arbitrary date if there are no purchases to split."""
    return orders.filter(is_sale()).agg(F.max(day_of("invoice_date"))).first()[
        0
    ] or date(1970, 1, 1)


def training_cutoff(orders: DataFrame, held_out_days: int) -> date:
    """Return the last training date, reserving the `held_out_days` up to the latest purchase for testing."""
    return last_purchase_day(orders) - timedelta(days=held_out_days)


def purchases_until(orders: DataFrame, cutoff: date) -> DataFrame:
    return orders.filter(is_sale() & (day_of("invoice_date") <= F.lit(cutoff)))


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


@contextmanager
def training_set(examples: DataFrame, key: str, row_count: int) -> Iterator[DataFrame]:
    """Yield `examples` cached with deterministic partitioning and row order.

    MLlib samples its initial values per partition, so a fixed seed is reproducible only with the same layout.
    """
    num_partitions = max(MIN_PARTITIONS, row_count // ROWS_PER_PARTITION)
    with cached(
        examples.repartition(num_partitions, key).sortWithinPartitions(key)
    ) as train_df:
        yield train_df


def fit_kmeans(
    points: DataFrame, key: str, row_count: int, num_clusters: int, iterations: int
) -> KMeansModel:
    """Fit reproducible k-means on `features`. Only the row solver handles fewer distinct points than clusters."""
    with training_set(points.select(key, "features"), key, row_count) as examples:
        return KMeans(
            k=num_clusters, seed=SEED, maxIter=iterations, tol=0.005, solver="row"
        ).fit(examples)
