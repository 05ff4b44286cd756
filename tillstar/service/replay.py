"""Batch replay of the stock service's request log, with the same results as processing requests sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name
from tillstar.operators.scans import Ordered, total
from tillstar.service.accounts import authorize
from tillstar.service.stock_posts import (
    EXPORT_ENDPOINT,
    POST_ENDPOINT,
    validate_records,
)
from tillstar.sinks.warehouse import Warehouse
from tillstar.specs import EXTERNAL_NAMES, SERVED_STOCK, STOCK
from tillstar.storage import materialize, release, write_table


def build_responses(requests_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return each distinct request with its HTTP `status_code` and the item columns parsed from its payload."""
    endpoint = F.col("endpoint")
    status = F.col("status")
    status_code = (
        F.when(~endpoint.isin(POST_ENDPOINT, EXPORT_ENDPOINT), 404)
        .when(status.isin("no_token", "expired", "unknown"), 401)
        .when(status == "invalid", 500)
        .when(status == "inactive", 400)
        .when((endpoint == POST_ENDPOINT) & (F.col("verdict") != "accepted"), 422)
        .otherwise(200)
    )
    validated_df = validate_records(authorize(requests_df.distinct(), accounts_df))
    return validated_df.select(
        "request_id",
        "received_at",
        "endpoint",
        status_code.alias("status_code"),
        *STOCK.names
    )


def replay_requests(
    requests_df: DataFrame,
    accounts_df: DataFrame,
    warehouse: Warehouse,
    responses_path: str,
) -> DataFrame:
    """Write the response log to `responses_path`, append accepted items to the served stock table, and return the log.

    Status codes do not depend on the stock table, and an export's size is the initial table size plus the items
    accepted before it. The replay therefore needs only two running totals: new rows and new stock codes.
    """
    responses_df = materialize(build_responses(requests_df, accounts_df), "answers")
    order_columns = ["received_at", "request_id"]
    is_export = (F.col("status_code") == 200) & (F.col("endpoint") == EXPORT_ENDPOINT)
    accepted_items_df = responses_df.filter((F.col("status_code") == 200) & ~is_export)

    stock_counts_df = (
        warehouse.read(SERVED_STOCK).toDF(*STOCK.names).groupBy("stock_code").count()
    )
    stock_counts_df = materialize(stock_counts_df, "codes")
    initial_row_count, initial_code_count = stock_counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("stock_code")
    ).first()
    first_seen_df = accepted_items_df.groupBy("stock_code").agg(
        F.min(F.struct(*order_columns)).alias("first")
    )
    event_dfs = [
        accepted_items_df.select(*order_columns, F.lit(1).alias("new_rows")),
        first_seen_df.join(stock_counts_df, "stock_code", "left_anti").select(
            "first.*", F.lit(1).alias("new_codes")
        ),
        responses_df.filter(is_export).drop(*STOCK.names),
    ]
    running_totals_df = (
        Ordered.of(union_by_name(event_dfs), [], order_columns)
        .running(rows=total("new_rows"), codes=total("new_codes"))
        .rows
    )
    export_counts = {
        "exported_rows": F.col("rows") + initial_row_count,
        "exported_codes": F.col("codes") + initial_code_count,
    }
    response_log_df = union_by_name(
        [
            running_totals_df.filter(is_export).withColumns(export_counts),
            responses_df.filter(~is_export),
        ]
    )
    response_log_df = write_table(
        response_log_df.select("request_id", "endpoint", "status_code", *export_counts),
        responses_path,
    )
    warehouse.append(SERVED_STOCK, accepted_items_df.withColumnsRenamed(EXTERNAL_NAMES))
    release(responses_df, stock_counts_df)
    return response_log_df
