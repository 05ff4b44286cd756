"""CSV ingestion and archive extraction queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import sql
from tillstar.operators import rows
from tillstar.sources import archives, exports, staged
from tillstar.sources.cells import cast_cells
from tillstar.sources.tables import read_table
from tillstar.specs import (
    ARCHIVES,
    CLEAN_LINES,
    EXPORT_FILES,
    EXTERNAL_NAMES,
    STAGED_RECORDS,
    STOCK,
)
from tillstar.storage import create_temp_folder


def ingest_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the CSV members of readable archives, typed but not cleaned."""
    return archives.extract_archive_lines(read_table(spark, data_dir, ARCHIVES))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives into a new landing folder and return the manifest."""
    return archives.unpack(
        read_table(spark, data_dir, ARCHIVES), create_temp_folder(spark, "landing")
    )


_EXPORT_RECORDS = rf"""(
    SELECT file_id, record_no - 1 AS record_no, {sql.split_csv_record("record")} AS cells
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT file_id, regexp_extract_all(
                CASE WHEN charset_name = 'ISO-8859-1'
                    THEN array_to_string(list_transform(
                        regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')
                    ELSE ltrim(decode(content), chr(65279)) END,
                '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM export_files)))"""


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standalone exports into one typed table, mapping columns by header and flagging malformed records."""
    return exports.parse_export_lines(read_table(spark, data_dir, EXPORT_FILES))


_CELLS_BY_HEADER = ", ".join(
    f"r.cells[list_position(list_transform(h.cells, lambda cell: lower(cell)), '{header_name.lower()}')] AS {name}"
    for name, header_name in EXTERNAL_NAMES.items()
)

EXPORT_LINES_SQL = f"""
WITH records AS {_EXPORT_RECORDS},
bound AS (
    SELECT r.file_id, r.record_no, {_CELLS_BY_HEADER}, len(r.cells) <> len(h.cells) AS miscounted
    FROM records r JOIN records h ON r.file_id = h.file_id AND h.record_no = 0
    WHERE r.record_no > 0),
typed AS (
    SELECT *, {sql.parse_integer("quantity", "INTEGER")} AS units, {sql.parse_double("unit_price")} AS price,
        {sql.parse_integer("customer_id", "BIGINT")} AS customer
    FROM bound)
SELECT file_id, record_no, invoice_no, stock_code, description, units AS quantity, invoice_date,
    price AS unit_price, customer AS customer_id, country,
    miscounted OR (units IS NULL) <> (typed.quantity IS NULL) OR (price IS NULL) <> (typed.unit_price IS NULL)
        OR (customer IS NULL) <> (typed.customer_id IS NULL) AS malformed
FROM typed"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of each export."""
    return exports.infer_column_types(read_table(spark, data_dir, EXPORT_FILES))


INFERRED_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_id, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1)::INTEGER AS column_no
    FROM {_EXPORT_RECORDS})
SELECT h.file_id, h.column_no, coalesce(h.cell, '') AS column_name, count(v.cell) AS value_count,
    CASE WHEN count(v.cell) = 0 THEN 'string'
        WHEN count(v.cell) = count({sql.parse_integer("v.cell", "INTEGER")}) THEN 'int'
        WHEN count(v.cell) = count({sql.parse_integer("v.cell", "BIGINT")}) THEN 'bigint'
        WHEN count(v.cell) = count({sql.parse_double("v.cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells h LEFT JOIN cells v ON h.file_id = v.file_id AND h.column_no = v.column_no AND v.record_no > 0
WHERE h.record_no = 0
GROUP BY h.file_id, h.column_no, h.cell"""


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each export's header and the standard header."""
    return exports.build_header_report(read_table(spark, data_dir, EXPORT_FILES))


HEADER_REPORT_SQL = f"""
WITH headers AS (
    SELECT f.file_id, coalesce(list_transform(h.cells, lambda cell: coalesce(cell, '')), []) AS found,
        {list(EXTERNAL_NAMES.values())} AS expected
    FROM export_files f LEFT JOIN {_EXPORT_RECORDS} h ON f.file_id = h.file_id AND h.record_no = 0)
SELECT file_id, len(found)::INTEGER AS column_count,
    coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(found, n)), ','), '')
        AS missing_names,
    coalesce(array_to_string(list_filter(found, lambda n: NOT list_contains(expected, n)), ','), '')
        AS unexpected_names,
    list_filter(found, lambda n: list_contains(expected, n))
        = list_filter(expected, lambda n: list_contains(found, n)) AS in_order,
    found = expected AS conforms
FROM headers"""


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged records into the line columns by position. Values that cannot be cast become null."""
    cells_df = staged.parse_staged_cells(read_table(spark, data_dir, STAGED_RECORDS))
    return cast_cells(cells_df, CLEAN_LINES).drop("malformed")


TYPED_STAGED_LINES_SQL = f"SELECT line_id, {sql.LINE_COLUMNS} FROM {sql.STAGED_LINES}"


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headerless staged lines with the standard header names, for consumers that expect them."""
    lines_df = staged.staged_lines(read_table(spark, data_dir, STAGED_RECORDS)).drop(
        "malformed"
    )
    return rows.rename_positional(lines_df, list(EXTERNAL_NAMES.values()))


RENAMED_STAGED_LINES_SQL = f"""
SELECT * FROM (SELECT {sql.LINE_COLUMNS} FROM {sql.STAGED_LINES}) AS named ({", ".join(EXTERNAL_NAMES.values())})"""


STOCK_ROWS_SQL = "SELECT stock_code, description, unit_price FROM stock_table"
