"""Provision the serving databases with enforced constraints and the names that external consumers expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.checks import is_too_long
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_missing, first_per_key
from tillstar.reporting import log_sample
from tillstar.sinks.database import Database
from tillstar.specs import (
    EXTERNAL_NAMES,
    SERVED_CUSTOMERS,
    SERVED_ORDERS,
    SERVED_STOCK,
    SERVED_USERS,
    TableSpec,
)
from tillstar.storage import materialize, release

_REPORT_SCHEMA = """array<struct<table_name: string, column_name: string, column_no: int, max_length: int, required: boolean,
    in_primary_key: boolean, refers_to: string, value_count: bigint>>"""


def provision_tables(
    orders: DataFrame,
    stock: DataFrame,
    customers: DataFrame,
    users: DataFrame,
    shop_db: Database,
    accounts_db: Database,
) -> DataFrame:
    """Recreate the star schema in `shop_db` and the users table in `accounts_db`, loading only valid rows.

    Drops rows that violate not-null or length constraints, deduplicates by key (keeping the first row in
    ascending order), then drops orders with no matching product or customer. Returns each column's definition
    and value count, as reported by the databases.
    """
    stock = materialize(_apply_constraints(stock, SERVED_STOCK), "stock")
    customers = materialize(
        _apply_constraints(customers, SERVED_CUSTOMERS), "customers"
    )
    orders = _apply_constraints(orders, SERVED_ORDERS)
    users = _apply_constraints(users, SERVED_USERS)
    for spec, dimension in ((SERVED_STOCK, stock), (SERVED_CUSTOMERS, customers)):
        orders = lookup_join(orders, dimension.select(*spec.key), spec.key, "left_semi")

    report = []
    star_tables = [
        (SERVED_STOCK, stock),
        (SERVED_CUSTOMERS, customers),
        (SERVED_ORDERS, orders),
    ]
    for database, tables in (
        (shop_db, star_tables),
        (accounts_db, [(SERVED_USERS, users)]),
    ):
        database.recreate(tables)
        for spec, _ in tables:
            log_sample(f"Loaded {spec.name}", database.read(spec))
            counts = database.value_counts(spec)
            for index, (name, *constraints) in enumerate(database.describe(spec.name)):
                report.append((spec.name, name, index + 1, *constraints, counts[index]))
    release(stock, customers)
    return shop_db.spark.tvf.inline(
        F.array(*[F.struct(*map(F.lit, row)) for row in report]).cast(_REPORT_SCHEMA)
    )


def _apply_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    log_sample(f"Validating {spec.name}", df)
    df = spec.conform(df.withColumnsRenamed(EXTERNAL_NAMES))
    df = drop_missing(df, [*spec.key, *spec.required]).filter(
        ~is_too_long(spec.max_lengths)
    )
    return (
        first_per_key(df, spec.key, spec.attributes)
        if spec.attributes
        else df.distinct()
    )
