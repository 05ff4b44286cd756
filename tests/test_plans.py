"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, collect_rows, settings
from tillstar.analytics.queries import weekly_product_demand
from tillstar.lines import clean_lines, get_distinct_line_keys
from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import lookup_join, salted_lookup, tiled_join
from tillstar.operators.rows import flag_repeats
from tillstar.operators.scans import Ordered, position
from tillstar.quality import queries as quality
from tillstar.quality.gate import count_gate_violations
from tillstar.sinks.json_files import document_parts, write_nested_json
from tillstar.sources import queries as sources
from tillstar.sources.staged import staged_lines
from tillstar.sources.tables import read_table
from tillstar.specs import INVOICE_LINES, STAGED_RECORDS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def raw(spark, small_dir):
    return read_table(spark, small_dir, INVOICE_LINES)


def test_clean_lines_shuffles_once_after_partial_deduplication(raw):
    after_shuffle, before_shuffle = get_executed_plan(clean_lines(raw)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert (after_shuffle + before_shuffle).count("regexp_replace") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, raw, small_dir):
    keys_plan = get_executed_plan(get_distinct_line_keys(raw))
    assert "description" not in keys_plan and "PushedFilters: [IsNotNull(" in keys_plan
    demand_plan = get_executed_plan(weekly_product_demand(spark, small_dir))
    assert "customer_id" not in demand_plan and "GreaterThan(quantity,0)" in demand_plan


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: count_gate_violations(
            staged_lines(read_table(spark, data_dir, STAGED_RECORDS))
        ),
        quality.null_profile,
        quality.column_profile,
        quality.duplicate_groups,
        quality.heavy_hitter_keys,
        quality.delivery_drift_alerts,
        sources.read_csv_exports,
        sources.infer_csv_types,
    ],
)
def test_checks_use_single_scan_and_no_python_udfs(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    fact_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    dimension_df = (
        spark.range(90_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(fact_df, dimension_df, ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert "skew=true" not in get_executed_plan(
            fact_df.join(dimension_df, "key", "left").groupBy("key").sum("id", "count")
        )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flag_repeats(df.drop("id"), ["key"], ["key"], "repeated"),
        lambda df: Ordered.of(df, ["key"], ["id"]).running(place=position()).rows,
        lambda df: tiled_join(df, df.withColumnRenamed("id", "other"), ["key"], 100),
        lambda df: salted_lookup(df, df.groupBy("key").count(), ["key"], 16),
    ],
    ids=["flag_repeats", "running", "tiled_join", "salted_lookup"],
)
def test_single_hot_key_is_distributed_across_partitions(spark, operator):
    skewed_df = spark.range(0, 800, 1, 16).withColumn(
        "key", (F.col("id") / 1000).cast("int")
    )
    with settings(spark, NO_BROADCAST_CONF):
        partition_ids = (
            operator(skewed_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pandas()
            .task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_skewed_invoice_is_range_partitioned_and_exported_as_one_document(
    spark, tmp_path
):
    lines_df = spark.range(9000).selectExpr(
        "if(id % 3 > 0, id % 500, 250) AS invoice", "id"
    )
    layout = ("invoice", {"total": F.sum("id")}, "lines", ["id"])
    with settings(spark, NO_BROADCAST_CONF):
        parts_df = document_parts(lines_df, *layout)
        assert "Window" not in get_executed_plan(parts_df)
        assert (
            max(
                count
                for _, count in collect_rows(
                    parts_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 1500
        )
        write_nested_json(lines_df, str(tmp_path), *layout)
    expected_df = lines_df.groupBy("invoice").agg(
        F.sum("id"), F.sort_array(F.collect_list("id"))
    )
    assert_same_rows(
        spark.read.json(str(tmp_path)).select("invoice", "total", "lines.id"),
        collect_rows(expected_df),
    )


def test_global_running_aggregate_uses_one_partition_per_range(spark):
    with settings(spark, NO_BROADCAST_CONF):
        numbered_df = (
            Ordered.of(spark.range(1600), [], ["id"]).running(place=position()).rows
        )
        partition_ids = collect_rows(
            numbered_df.where("place = id + 1").select(F.spark_partition_id())
        )
    assert len(partition_ids) == 1600 and len(set(partition_ids)) == 16


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    # Enumerating all item pairs in basket -1 would produce five billion rows.
    items_df = spark.range(100_000).toDF("item")
    entries_df = items_df.select(
        F.explode(F.array(F.lit(-1), F.floor(F.col("item") / 2))).alias("basket"),
        "item",
    )
    assert collect_rows(
        Baskets.of(entries_df).frequent_pairs(2).groupBy("together").count()
    ) == [(2, 50_000)]
