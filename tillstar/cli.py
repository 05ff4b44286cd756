"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import queries as analytics_queries
from tillstar.functions.dates import DELIVERY_FORMATS, STANDARD_ONLY, DateFormats
from tillstar.models import queries as model_queries
from tillstar.plans import exports, incremental, refresh, star
from tillstar.plans import queries as plan_queries
from tillstar.quality import queries as quality_queries
from tillstar.quality.gate import (
    GateFailure,
    read_checked_table,
    validate_staging_folder,
)
from tillstar.reporting import log, log_sample
from tillstar.service import accounts as account_jobs
from tillstar.service import queries as service_queries
from tillstar.service import stock_posts
from tillstar.service.replay import replay_requests
from tillstar.session import build_session
from tillstar.sinks.database import Database
from tillstar.sinks.jdbc import JdbcWarehouse
from tillstar.sinks.sqlite import SqliteWarehouse
from tillstar.sinks.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse
from tillstar.sources import archives
from tillstar.sources import queries as source_queries
from tillstar.sources.csv_files import is_csv
from tillstar.sources.tables import stream_table
from tillstar.specs import (
    ACCOUNTS,
    ARCHIVES,
    CUSTOMERS,
    EXTERNAL_NAMES,
    INVOICE_LINES,
    NEW_ACCOUNTS,
    REQUESTS,
    SERVED_USERS,
    STAR_TABLES,
    STOCK,
)
from tillstar.storage import write_table
from tillstar.streaming import queries as stream_queries
from tillstar.streaming.archives import ArchiveIngest
from tillstar.streaming.job import TableLayout
from tillstar.streaming.lines import (
    HourlySales,
    LineCleaner,
    QualityMonitor,
    StarUpkeep,
    UnmatchedReturns,
)
from tillstar.streaming.requests import ApiSessions, LatestStockItems

QUERY_MODULES = (
    source_queries,
    plan_queries,
    quality_queries,
    service_queries,
    analytics_queries,
    model_queries,
    stream_queries,
)

# Job name -> (job class, streaming source table, static lookup tables).
STREAMS = {
    "archives": (ArchiveIngest, ARCHIVES, ()),
    "clean-lines": (LineCleaner, INVOICE_LINES, ()),
    "star": (StarUpkeep, INVOICE_LINES, ()),
    "hourly-sales": (HourlySales, INVOICE_LINES, ()),
    "quality": (QualityMonitor, INVOICE_LINES, (STOCK, CUSTOMERS)),
    "unmatched-returns": (UnmatchedReturns, INVOICE_LINES, ()),
    "stock-items": (LatestStockItems, REQUESTS, (ACCOUNTS,)),
    "sessions": (ApiSessions, REQUESTS, ()),
}

# Read database credentials from the environment to keep them out of process lists and scheduler logs.
CREDENTIAL_VARIABLES = {"user": "TILLSTAR_DB_USER", "password": "TILLSTAR_DB_PASSWORD"}

# Options added to every command that takes a warehouse. They only apply to `jdbc:` URLs.
JDBC_OPTIONS = {
    "external_names": {
        "action": "store_true",
        "help": "name columns as outside readers do, such as StockCode",
    },
    "keep_definition": {
        "action": "store_true",
        "help": "empty a table instead of dropping it, keeping its grants",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "how many connections read or write a table at once",
    },
}


def open_warehouse(
    spark: SparkSession, uri: str, external_names: bool = False, **jdbc_options
) -> Warehouse:
    """Open a warehouse from a `jdbc:` URL, `sqlite:<file>`, `catalog:<database>` or a directory path."""
    if uri.startswith("jdbc:"):
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        column_names = EXTERNAL_NAMES if external_names else {}
        return JdbcWarehouse(
            spark, uri, credentials, column_names=column_names, **jdbc_options
        )
    if uri.startswith("sqlite:"):
        return SqliteWarehouse(spark, uri.removeprefix("sqlite:"))
    if uri.startswith("catalog:"):
        return CatalogWarehouse(spark, uri.removeprefix("catalog:"))
    return FolderWarehouse(spark, uri)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `queries` modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def date_layouts(names: str) -> DateFormats:
    """Look up date formats from a comma-separated list of names."""
    formats_by_name = {fmt.name: fmt for fmt in DELIVERY_FORMATS}
    if not set(names.split(",")) <= set(formats_by_name):
        raise argparse.ArgumentTypeError(f"choose from {', '.join(formats_by_name)}")
    return [formats_by_name[name] for name in names.split(",")]


def _refresh(
    spark: SparkSession,
    source: str,
    staging: str,
    target: Warehouse,
    dates: DateFormats = STANDARD_ONLY,
    refuse_empty: bool = False,
) -> None:
    """Run the daily pipeline: extract archives, clean, stage and validate their lines, and load the star schema."""
    refresh.refresh_from_archives(spark, source, staging, target, dates, refuse_empty)


def _unpack(spark: SparkSession, source: str, landing: str, manifest: str) -> None:
    """Extract all archives into a landing directory and write their manifest."""
    write_table(
        archives.unpack(archives.read_archives(spark, source), landing), manifest
    )


def _clean(
    spark: SparkSession,
    source: str,
    staging: str,
    encoding: str = "UTF-8",
    dates: DateFormats = STANDARD_ONLY,
) -> None:
    """Clean a raw file with a header, or all *.csv files under a directory, and write the result to staging."""
    refresh.stage_csv_files(
        spark, source, staging, dates, encoding=encoding, wanted=is_csv
    )


def _validate(spark: SparkSession, staging: str) -> None:
    """Run the quality gate on a staging directory."""
    log.info("%d lines passed the gate", validate_staging_folder(spark, staging))


def _load(spark: SparkSession, staging: str, target: Warehouse) -> None:
    """Overwrite the star schema from a staging directory."""
    star.load_staging_folder(spark, staging, target)


def _resume(
    spark: SparkSession,
    data: str,
    run_folder: str,
    target: Warehouse,
    retry_delay: float = 300.0,
    refuse_empty: bool = False,
) -> None:
    """Refresh the star schema from raw invoice lines, skipping steps marked complete in the run directory."""
    raw_df = read_checked_table(spark, data, INVOICE_LINES)
    refresh.resumable_refresh(
        raw_df, run_folder, target, retry_delay=retry_delay, refuse_empty=refuse_empty
    )


def _quarantine(
    spark: SparkSession,
    data: str,
    rejected: str,
    target: Warehouse,
    refuse_empty: bool = False,
) -> None:
    """Refresh the star schema from valid raw lines and quarantine the rest with a rejection reason."""
    refresh.refresh_with_quarantine(
        read_checked_table(spark, data, INVOICE_LINES), rejected, target, refuse_empty
    )


def _merge(spark: SparkSession, data: str, facts: str) -> None:
    """Insert new raw invoice lines into a fact table partitioned by month."""
    raw_df = read_checked_table(spark, data, INVOICE_LINES)
    incremental.merge_new_orders(raw_df, incremental.monthly_fact_table(spark, facts))


def _backfill(spark: SparkSession, data: str, facts: str) -> None:
    """Overwrite the monthly fact table partitions covered by the raw invoice lines."""
    fact_table = incremental.monthly_fact_table(spark, facts)
    report_df = incremental.backfill_months(
        read_checked_table(spark, data, INVOICE_LINES), fact_table
    )
    log_sample(
        "Replaced months", report_df.filter("replaced").orderBy("invoice_month"), 120
    )


def _rebuild(
    spark: SparkSession, source: Warehouse, target: Warehouse, rejected: str
) -> None:
    """Rebuild the star schema to satisfy its key, foreign key and length constraints. Databases also enforce them."""
    log_sample(
        "Outcomes",
        star.rebuild_with_constraints(*map(source.read, STAR_TABLES), target, rejected),
        20,
    )


def _publish(spark: SparkSession, source: Warehouse, target: Warehouse) -> None:
    """Copy the star schema to another warehouse, such as a database, then read it back and log its checksums."""
    star.copy_star(source, target)
    log_sample("Published columns", star.star_checksums(target), 20)


def _provision(
    spark: SparkSession, data: str, shop: Warehouse, accounts: Warehouse
) -> None:
    """Provision the star schema and user databases with the names and constraints that consumers expect."""
    if not (isinstance(shop, Database) and isinstance(accounts, Database)):
        raise ValueError("Give a jdbc: URL or sqlite:<file> for both databases.")
    log_sample(
        "Declared columns",
        plan_queries.provision_databases(spark, data, shop, accounts),
        20,
    )


def _replay(
    spark: SparkSession, data: str, shop: Warehouse, accounts: Warehouse, responses: str
) -> None:
    """Replay the request log against provisioned databases, appending the accepted stock items."""
    replay_requests(
        read_checked_table(spark, data, REQUESTS),
        accounts.read(SERVED_USERS),
        shop,
        responses,
    )


def _export_stock(spark: SparkSession, source: Warehouse, output: str) -> None:
    """Export a warehouse's stock table as CSV with a header."""
    exports.export_stock(source.read(STOCK), output)


def _add_stock(
    spark: SparkSession, data: str, target: Warehouse, rejected: str
) -> None:
    """Append valid items posted by active accounts to a warehouse's stock table."""
    requests_df = read_checked_table(spark, data, REQUESTS)
    users_df = read_checked_table(spark, data, ACCOUNTS)
    stock_posts.append_items(requests_df, users_df, target, rejected)


def _upsert_stock(
    spark: SparkSession, data: str, table: str, buckets: int | None = None
) -> None:
    """Upsert posted items into a table keyed by stock code, seeding it from the published stock if it is empty."""
    stock_table = stock_posts.current_stock_table(spark, table, buckets)
    stock_table.recover()
    if not stock_table.partitions():
        stock_posts.seed_current_stock(
            read_checked_table(spark, data, STOCK), stock_table
        )
    requests_df = read_checked_table(spark, data, REQUESTS)
    users_df = read_checked_table(spark, data, ACCOUNTS)
    stock_posts.upsert_items(
        stock_posts.get_accepted_items(requests_df, users_df), stock_table
    )


def _add_accounts(
    spark: SparkSession, data: str, target: Warehouse, outcomes: str
) -> None:
    """Recreate the account table from the existing accounts and the new ones that pass validation."""
    new_df = read_checked_table(spark, data, NEW_ACCOUNTS)
    existing_df = read_checked_table(spark, data, ACCOUNTS)
    write_table(account_jobs.load_accounts(new_df, existing_df, target), outcomes)


def _stream(
    spark: SparkSession,
    job: str,
    data: str,
    target: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Start or resume a streaming job. Without a trigger interval, it processes the available data and stops."""
    job_cls, source_spec, lookup_specs = STREAMS[job]
    if buckets is not None and job_cls not in (StarUpkeep, LatestStockItems):
        raise ValueError(f"The job {job} has no bucketed table.")
    lookups = [read_checked_table(spark, data, spec) for spec in lookup_specs]
    kwargs = {} if buckets is None else {"layout": TableLayout(buckets=buckets)}
    job_cls(spark, target, *lookups, **kwargs).start(
        stream_table(spark, data, source_spec), every
    ).awaitTermination()


def _query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a query on a directory of source tables, and show the first rows or write the full result as Parquet."""
    result_df = discover_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


COMMANDS = {
    "refresh": _refresh,
    "unpack": _unpack,
    "clean": _clean,
    "validate": _validate,
    "load": _load,
    "resume": _resume,
    "quarantine": _quarantine,
    "merge": _merge,
    "backfill": _backfill,
    "rebuild": _rebuild,
    "publish": _publish,
    "provision": _provision,
    "replay": _replay,
    "export-stock": _export_stock,
    "add-stock": _add_stock,
    "upsert-stock": _upsert_stock,
    "add-accounts": _add_accounts,
    "stream": _stream,
    "query": _query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its handler's signature."""
    parser = argparse.ArgumentParser(
        prog="tillstar",
        epilog="A warehouse is a folder, catalog:<database>, sqlite:<file> or a jdbc: URL.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    arg_settings = {
        "job": {"choices": list(STREAMS)},
        "name": {"choices": sorted(discover_queries()), "metavar": "QUERY"},
        "dates": {
            "type": date_layouts,
            "help": "accepted date layouts, such as standard,seconds",
        },
        "retry_delay": {
            "type": float,
            "help": "seconds before a failed step is tried again",
        },
        "refuse_empty": {
            "action": "store_true",
            "help": "fail the gate if there are no lines to publish",
        },
        "buckets": {
            "type": int,
            "help": "hash buckets of a new keyed table; an existing one keeps its own",
        },
        "every": {"help": 'time between micro-batches, such as "1 minute"'},
    }
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in list(inspect.signature(handler).parameters.values())[1:]:
            flag = f"--{option.name.replace('_', '-')}"
            required = option.default is option.empty
            subparser.add_argument(
                flag,
                required=required,
                default=option.default,
                **arg_settings.get(option.name, {}),
            )
        for option, settings in (
            JDBC_OPTIONS.items() if _get_warehouse_params(handler) else ()
        ):
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def _get_warehouse_params(handler: Callable) -> list[str]:
    return [
        name
        for name, annotation in inspect.get_annotations(handler).items()
        if annotation is Warehouse
    ]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the quality gate fails; any other error propagates."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    jdbc_options = {name: options.pop(name) for name in JDBC_OPTIONS if name in options}
    for name in _get_warehouse_params(COMMANDS[command]):
        options[name] = open_warehouse(spark, options[name], **jdbc_options)
    try:
        COMMANDS[command](spark, **options)
    except GateFailure as exc:
        log.error("%s", exc)
        return 1
    return 0
