"""Schemas and constraints for the shop's tables, shared by reads, validation and table creation.

Timestamps are wall-clock values (TIMESTAMP_NTZ), so results do not depend on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


@dataclass(frozen=True)
class TableSpec:
    """Columns and constraints of a table. Spark does not store constraints, so jobs validate them before writing.

    `references` maps each foreign key column to its parent table, whose key column has the same name.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in the order used to break ties between rows with the same key."""
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def ddl(self) -> str:
        """The column list for CREATE TABLE, with length limits as VARCHAR."""
        varchar_types = {
            name: f"varchar({limit})" for name, limit in self.max_lengths.items()
        }
        return ", ".join(
            f"{name} {varchar_types.get(name, dtype.simpleString())}"
            for name, dtype in self.columns.items()
        )

    def extended(self, **columns: DataType) -> "TableSpec":
        """Return a copy of this spec with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def renamed(self, name_mapping: Mapping[str, str]) -> "TableSpec":
        """Return a copy of this spec with all columns renamed."""
        return TableSpec(
            self.name,
            {name_mapping[name]: dtype for name, dtype in self.columns.items()},
            tuple(name_mapping[name] for name in self.key),
            tuple(name_mapping[name] for name in self.required),
            {name_mapping[name]: limit for name, limit in self.max_lengths.items()},
            {name_mapping[name]: parent for name, parent in self.references.items()},
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to their declared types."""
        return df.select(
            *[
                F.col(name).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            ]
        )


LINE_KEY = ("invoice_no", "stock_code", "quantity", "invoice_date", "customer_id")

# Maps each line column to its name in CSV headers and JSON bodies.
EXTERNAL_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

RAW_LINES = TableSpec(
    "raw_lines",
    {
        "invoice_no": STRING,
        "stock_code": STRING,
        "description": STRING,
        "quantity": INT,
        "invoice_date": STRING,
        "unit_price": DOUBLE,
        "customer_id": BIGINT,
        "country": STRING,
    },
    key=LINE_KEY,
    required=LINE_KEY,
)

CLEAN_LINES = TableSpec(
    "clean_lines",
    {**RAW_LINES.columns, "invoice_date": TIMESTAMP_NTZ},
    key=LINE_KEY,
    required=LINE_KEY,
)

INVOICE_LINES = TableSpec(
    "invoice_lines",
    {**RAW_LINES.columns, "received_at": TIMESTAMP_NTZ},
    max_lengths={
        "invoice_no": 255,
        "stock_code": 255,
        "description": 255,
        "country": 255,
    },
)

ORDERS = TableSpec(
    "orders_table",
    {name: CLEAN_LINES.columns[name] for name in LINE_KEY},
    key=LINE_KEY,
    required=LINE_KEY,
    max_lengths={"invoice_no": 255, "stock_code": 255},
    references={"stock_code": "stock_table", "customer_id": "customers_table"},
)

STOCK = TableSpec(
    "stock_table",
    {"stock_code": STRING, "description": STRING, "unit_price": DOUBLE},
    key=("stock_code",),
    max_lengths={"stock_code": 255, "description": 255},
)

CUSTOMERS = TableSpec(
    "customers_table",
    {"customer_id": BIGINT, "country": STRING},
    key=("customer_id",),
    max_lengths={"country": 255},
)

STAR_TABLES = (ORDERS, STOCK, CUSTOMERS)

ACCOUNTS = TableSpec(
    "api_users",
    {
        "username": STRING,
        "full_name": STRING,
        "email": STRING,
        "hashed_password": STRING,
        "disabled": BOOLEAN,
    },
    key=("username",),
    required=("username", "hashed_password"),
    max_lengths={"username": 50, "full_name": 50, "email": 50, "hashed_password": 100},
)

# Serving schemas that the stock service and other external consumers expect in their databases.
_SERVED_ORDERS_COLUMNS = (
    "invoice_no",
    "invoice_date",
    "customer_id",
    "stock_code",
    "quantity",
)
SERVED_ORDERS = replace(
    ORDERS, columns={name: ORDERS.columns[name] for name in _SERVED_ORDERS_COLUMNS}
).renamed(EXTERNAL_NAMES)
SERVED_STOCK = STOCK.renamed(EXTERNAL_NAMES)
SERVED_CUSTOMERS = CUSTOMERS.renamed(EXTERNAL_NAMES)
SERVED_USERS = replace(ACCOUNTS, name="users")

NEW_ACCOUNTS = TableSpec(
    "new_accounts",
    {"entry_id": BIGINT, **ACCOUNTS.columns},
    key=ACCOUNTS.key,
    max_lengths=ACCOUNTS.max_lengths,
)

REQUESTS = TableSpec(
    "api_requests",
    {
        "request_id": BIGINT,
        "received_at": TIMESTAMP_NTZ,
        "endpoint": STRING,
        "username": STRING,
        "token_expires_at": TIMESTAMP_NTZ,
        "payload": STRING,
    },
    key=("request_id",),
)

ARCHIVES = TableSpec(
    "export_archives",
    {
        "archive_id": BIGINT,
        "file_name": STRING,
        "received_at": TIMESTAMP_NTZ,
        "content": BINARY,
    },
    key=("archive_id",),
)

EXPORT_FILES = TableSpec(
    "export_files",
    {
        "file_id": BIGINT,
        "file_name": STRING,
        "received_at": TIMESTAMP_NTZ,
        "charset_name": STRING,
        "content": BINARY,
    },
    key=("file_id",),
)

STAGED_RECORDS = TableSpec(
    "staged_lines", {"line_id": BIGINT, "csv_text": STRING}, key=("line_id",)
)

SOURCE_TABLES = (
    INVOICE_LINES,
    ARCHIVES,
    EXPORT_FILES,
    STAGED_RECORDS,
    *STAR_TABLES,
    ACCOUNTS,
    NEW_ACCOUNTS,
    REQUESTS,
)
