"""Customer segmentation using k-means on purchase recency, frequency and volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.customers import compute_rfm_metrics
from tillstar.lines import is_sale
from tillstar.models.training import feature_vector, fit_kmeans

RFM_COLUMNS = ("recency_days", "frequency", "units")


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and segment. Segments are numbered in ascending order of units bought.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    rfm = compute_rfm_metrics(
        orders.filter(is_sale()), F.col("quantity")
    ).withColumnRenamed("volume", "units")
    moments = [
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name))).alias(name)
        for name in RFM_COLUMNS
    ]
    stats = rfm.agg(F.count("*").alias("buyers"), *moments).first()
    if not stats.buyers:
        return rfm.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return (F.log1p(name) - mean) / stddev if stddev > 0 else F.lit(0.0)

    points = rfm.withColumn(
        "features", feature_vector([standardize(name) for name in RFM_COLUMNS])
    )
    model = fit_kmeans(points, "customer_id", stats.buyers, num_segments, iterations=60)
    centroid_units = [
        centroid[RFM_COLUMNS.index("units")] for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(centroid_units)), key=centroid_units.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(points).select(*rfm.columns, segment.alias("segment"))
