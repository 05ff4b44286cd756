"""Pure Python reference implementations for checking Spark logic that SQL cannot express."""

import csv
import io
import re
import zipfile


def _parse_integer(field: str | None, bits: int) -> int | None:
    is_valid = (
        field
        and re.fullmatch(r"[+-]?[0-9]+", field)
        and -(2 ** (bits - 1)) <= int(field) < 2 ** (bits - 1)
    )
    return int(field) if is_valid else None


def _parse_decimal(field: str | None) -> float | None:
    return (
        float(field)
        if field
        and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field)
        else None
    )


def read_zip_members(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (member.filename, archive.read(member))
            for member in archive.infolist()
            if not member.is_dir()
        ]
    except zipfile.BadZipFile:
        return None


def read_archive_lines(content: bytes) -> list[tuple]:
    """Parse raw invoice lines from the CSV files in a ZIP archive."""
    lines = []
    for name, data in read_zip_members(content) or []:
        if name.lower().endswith(".csv"):
            records = [
                fields
                for fields in csv.reader(
                    io.StringIO(data.decode("utf-8-sig"), newline="")
                )
                if fields
            ]
            for fields in records[1:]:
                (
                    invoice_no,
                    stock_code,
                    description,
                    quantity,
                    invoice_date,
                    unit_price,
                    customer_id,
                    country,
                ) = [field or None for field in fields + [""] * 8][:8]
                lines.append(
                    (
                        invoice_no,
                        stock_code,
                        description,
                        _parse_integer(quantity, 32),
                        invoice_date,
                        _parse_decimal(unit_price),
                        _parse_integer(customer_id, 64),
                        country,
                    )
                )
    return lines


def match_returns_fifo(orders: list[tuple]) -> list[tuple]:
    """Match returned units to purchases in FIFO order, per customer and product."""
    sorted_orders = sorted(orders, key=lambda row: (row[3], row[0], row[2]))
    remaining_units = {row: row[2] for row in sorted_orders if row[2] > 0}
    results = []
    for row in sorted_orders:
        _, stock_code, quantity, invoice_date, customer_id = row
        unmatched_units, matched_invoices = -quantity, []
        for purchase in remaining_units:
            if (
                unmatched_units > 0
                and remaining_units[purchase]
                and (purchase[1], purchase[4]) == (stock_code, customer_id)
                and purchase[3] <= invoice_date
            ):
                matched_units = min(unmatched_units, remaining_units[purchase])
                remaining_units[purchase] -= matched_units
                unmatched_units -= matched_units
                matched_invoices.append(purchase[0])
        if quantity < 0:
            first_and_last_invoice = (
                (matched_invoices[0], matched_invoices[-1])
                if matched_invoices
                else (None, None)
            )
            results.append(
                (
                    *row,
                    -quantity - unmatched_units,
                    unmatched_units,
                    len(matched_invoices),
                    *first_and_last_invoice,
                )
            )
    return results
