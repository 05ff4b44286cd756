"""Small source tables sampled from pools of edge-case values. All data is synthetic,
including the accounts, their hashes and the malformed text."""

import csv
import io
import json
import random
from datetime import timedelta

from tests.support import CSV_HEADER, ts, create_zip

INVOICES = [
    None,
    "",
    "7",
    "007",
    "C9",
    "c9",
    "10",
    "12",
    "999999",
    "1000000",
    "C1000004",
    "1" * 19,
    "x" * 256,
]
CODES = [
    None,
    "",
    " ",
    "A1",
    "A1",
    "A1",
    "a1",
    " A1 ",
    "B2",
    "B2",
    "0042",
    "é1",
    "É1",
    "#1",
    "🎁",
    "￮",
    "L" * 256,
]
NAMES = [
    *[
        None,
        "",
        "  ",
        "NULL",
        "RED MUG",
        "RED MUG",
        " red mug ",
        "MUG, RED",
        '14" PLATE',
        '"',
        "A\\B",
        '\\"',
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "竹の かご",
        "🎁" * 255,
        "🎁" * 256,
        "big red oak mug",
        "red oak mug",
    ],
]
QUANTITIES = [None, 0, 1, 1, 2, 6, 6, 12, -1, -6, 2_000_000_000]
PRICES = [
    None,
    0.0,
    -1.5,
    0.002,
    0.005,
    -0.005,
    1.005,
    2.5,
    2.5,
    2.5,
    10.0,
    10.01,
    250.0,
    float("nan"),
    float("inf"),
]
CUSTOMERS = [None, 10, 10, 10, 11, 12, 13, 14, -5, 2**40]
COUNTRIES = [None, "", " ", "France", "France", " france ", "Spain", "Île", "C" * 256]
GOOD_DATES = [
    *[
        "3/4/2023 9:15",
        "03/04/2023 09:15",
        "3/04/2023 9:15",
        "3/4/2023 0:00",
        "3/4/2023 00:00",
        "3/4/2023 23:59",
    ],
    *[
        "3/12/2023 2:30",
        "11/5/2023 1:30",
        "4/3/2023 9:15",
        "4/3/2023 9:16",
        "12/31/2022 23:59",
        "2/29/2024 8:00",
    ],
]
BAD_DATES = [
    *[
        None,
        "",
        "pending",
        "2/29/2023 8:00",
        "13/4/2023 9:15",
        "3/4/2023 24:00",
        "3/4/2023 9:60",
        "3/4/2023 9:5",
    ],
    *[
        " 3/4/2023 9:15",
        "3/4/2023 9:15\n",
        "003/4/2023 9:15",
        "3/4/2023 9:15:30",
        "3/4/2023 9:15:60",
    ],
    *[
        "3/4/23 9:15",
        "3/4/99 9:15",
        "2023-03-04 09:15:30",
        "2023-3-4 09:15:30",
        "٣/4/2023 9:15",
    ],
]
INTEGER_CELLS = [
    "",
    "6",
    "6",
    "6",
    "+6",
    "-006",
    "17.0",
    " 6",
    "2147483648",
    "9223372036854775808",
    "x",
    "٦",
]
PRICE_CELLS = [
    "",
    "2.5",
    "2.5",
    "2.5",
    "2.",
    ".5",
    "-1e2",
    "1E+2",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "2,5",
    ".",
]
TIME_CELLS = [
    *[
        "2023-03-04T09:15:00.000Z",
        "2023-03-04T09:15:00.000Z",
        "2023-03-12T02:30:00.250Z",
        "",
    ],
    *[
        "2023-02-30T09:15:00.000Z",
        "2023-03-04T09:15:00Z",
        "2023-03-04 09:15:00",
        "2023-03-04T24:00:00.000Z",
    ],
]
USERS = [
    ("ada", False),
    ("Ada", True),
    ("bo", None),
    ("", False),
    ("cy ", False),
    ("é" * 50, False),
]
USERNAMES = [
    None,
    "ada",
    "ada",
    "ada",
    "ada",
    "Ada",
    "bo",
    "",
    "cy",
    "cy ",
    "dee",
    "é" * 50,
    "é" * 51,
]
HEADERS = [
    CSV_HEADER,
    CSV_HEADER.lower(),
    ",".join(reversed(CSV_HEADER.split(","))),
    CSV_HEADER + ",Channel,Channel",
    'Quantity,"InvoiceNo",Quantity, Country,',
    "Notes",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_non_null(pool: list):
        return pick([value for value in pool if value is not None])

    def make_timestamp():
        return ts("2023-03-04 09:15") + timedelta(
            days=pick([-1, 0, 0, 3, 8, 28, 29, 31]),
            minutes=pick([0, 0, 30, 61, 525]),
            microseconds=pick([0, 0, 1, -1]),
        )

    def make_invoice_line() -> tuple:
        date = pick(GOOD_DATES if rng.random() < 0.8 else BAD_DATES)
        leading_fields = pick(INVOICES), pick(CODES), pick(NAMES), pick(QUANTITIES)
        return (
            *leading_fields,
            date,
            pick(PRICES),
            pick(CUSTOMERS),
            pick(COUNTRIES),
            make_timestamp(),
        )

    def make_near_duplicate(original: tuple) -> tuple:
        other = make_invoice_line()
        return tuple(
            other[i] if i in (2, 4, 5, 7, 8) and rng.random() < 0.3 else v
            for i, v in enumerate(original)
        )

    def make_csv_record(dates: list) -> str:
        pools = [
            INVOICES,
            CODES,
            NAMES,
            INTEGER_CELLS,
            dates,
            PRICE_CELLS,
            INTEGER_CELLS,
            COUNTRIES,
            NAMES,
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(
            [pick(pool) for pool in pools][: pick([8, 8, 8, 8, 9, 7, 5, 1])]
        )
        return buffer.getvalue().removesuffix("\r\n")

    def make_csv_text(header: str) -> str:
        records = [
            pick(["", make_csv_record(GOOD_DATES[5:]), make_csv_record(GOOD_DATES[5:])])
            for _ in range(pick([0, 1, 3, 30]))
        ]
        line_ending = pick(["\n", "\r\n"])
        return (
            pick(["", line_ending])
            + line_ending.join([header, *records])
            + pick(["", line_ending])
        )

    def make_export_file(file_id: int) -> tuple:
        charset = pick([None, "UTF-8", "ISO-8859-1"])
        encoding = (
            "latin-1" if charset == "ISO-8859-1" else pick(["utf-8", "utf-8-sig"])
        )
        text = make_csv_text(pick(HEADERS)) if file_id > 2 else "\r\n" * file_id
        return (
            file_id,
            "lines.csv",
            make_timestamp(),
            charset,
            text.encode(encoding, "replace"),
        )

    def make_payload() -> str | None:
        item = {
            "StockCode": pick([*CODES, 56]),
            "Description": pick([*NAMES, ["list"]]),
            "UnitPrice": pick(
                [
                    2.5,
                    2.5,
                    3,
                    -1,
                    0,
                    1e-3,
                    "2.50",
                    "1e2",
                    " 2",
                    "two",
                    None,
                    True,
                    {"net": 1},
                ]
            ),
            "Extra": {"StockCode": "nested"},
        }
        item.pop(pick([*item, *["Extra"] * 12]))
        text = json.dumps(
            item, indent=pick([None, 1]), ensure_ascii=pick([True, False])
        )
        return pick(
            [
                *[text] * 20,
                None,
                "",
                text[:-1],
                f"[{text}]",
                f"{text} x",
                text * 2,
                f" {text}\n",
                "null",
            ]
        )

    def make_request(request_id: int) -> tuple:
        request_time = make_timestamp()
        expiry = pick(
            [
                None,
                request_time,
                request_time - timedelta(microseconds=1),
                *[request_time + timedelta(minutes=5)] * 6,
            ]
        )
        return (
            request_id,
            request_time,
            pick(["additem", "additem", "pulllist"]),
            pick(USERNAMES),
            expiry,
            make_payload(),
        )

    def make_new_account(entry_id: int) -> tuple:
        contact_values = [None, "n", "n", "n", "n" * 50, "n" * 51]
        hashes = [None, "h", "h", "h", "h" * 100, "h" * 101]
        return (
            entry_id,
            pick(USERNAMES),
            pick(contact_values),
            pick(contact_values),
            pick(hashes),
            pick([None, True, False]),
        )

    lines = [make_invoice_line() for _ in range(900)]
    lines += [make_near_duplicate(pick(lines)) for _ in range(400)] + [
        (None,) * 8 + (make_timestamp(),)
    ]
    order_times = [
        ts("2022-11-30 23:59"),
        ts("2023-03-04 09:15"),
        ts("2023-03-04 23:59"),
        ts("2023-03-12 02:30"),
    ]
    orders = [
        (
            pick_non_null(INVOICES),
            pick_non_null(CODES),
            pick_non_null(QUANTITIES),
            pick(order_times),
            pick_non_null(CUSTOMERS),
        )
        for _ in range(150)
    ]
    published_orders = [
        (*row[:2], row[3], order_times[1], row[6])
        for row in lines
        if row[4] == GOOD_DATES[0]
    ]
    orders += [row for row in published_orders if None not in row]
    records = [make_csv_record(TIME_CELLS) for _ in range(200)] + [""]
    requests = [make_request(request_id) for request_id in rng.sample(range(1000), 400)]
    archive = create_zip(
        ("a.csv", make_csv_text(CSV_HEADER)),
        ("in/", ""),
        ("in/B.CSV", make_csv_text(CSV_HEADER)),
        ("notes.txt", "x"),
    )
    bom_archives = [
        create_zip(("a.csv", "\ufeff" + make_csv_text(CSV_HEADER))) for _ in range(12)
    ]
    contents = [
        archive,
        archive,
        archive[:-9],
        b"",
        b"no zip",
        create_zip(),
        *bom_archives,
    ]
    return {
        "invoice_lines": lines,
        "export_archives": [
            (index, "same.zip", make_timestamp(), content)
            for index, content in enumerate(contents)
        ],
        "export_files": [make_export_file(file_id) for file_id in range(40)],
        "staged_lines": list(enumerate(records + records[:30])),
        "orders_table": list(dict.fromkeys(orders)),
        "stock_table": [
            (
                pick_non_null([*CODES[:-4], "UNSOLD", "L" * 256]),
                pick(NAMES),
                pick(PRICES),
            )
            for _ in range(25)
        ]
        * 2,
        "customers_table": list(
            dict.fromkeys(
                (pick_non_null(CUSTOMERS[:-2]), pick(COUNTRIES)) for _ in range(10)
            )
        ),
        "api_users": [
            (name, pick([None, "A Name"]), "a@example.com", "made-up-hash", flag)
            for name, flag in USERS
        ],
        "new_accounts": [
            make_new_account(entry_id) for entry_id in rng.sample(range(1000), 120)
        ],
        "api_requests": requests + requests[:40],
    }
