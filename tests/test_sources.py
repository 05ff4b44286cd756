"""Tests for archive and CSV sources. The corrupt archives and malicious member names are synthetic."""

import gzip
import hashlib
import re
import subprocess
import sys
from collections import Counter
from functools import partial
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from tests import plain
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    ts,
    create_df,
    collect_rows,
    settings,
    read_table_rows,
    create_zip,
)
from tillstar.functions import csv_text
from tillstar.sinks.csv_files import export_csv
from tillstar.sources import archives, csv_files, exports, queries, staged
from tillstar.sources.record_pieces import (
    SplitPoint,
    file_pieces,
    scan_span_quote_states,
)
from tillstar.sources.tables import read_table
from tillstar.sources.zip_members import csv_pieces, landing_path
from tillstar.specs import (
    ARCHIVES,
    EXPORT_FILES,
    EXTERNAL_NAMES,
    INVOICE_LINES,
    STAGED_RECORDS,
)

RECORD = "1001,A1,RED MUG,6,3/4/2023 9:15,2.5,10,France"


def create_archives_df(spark, *contents):
    return create_df(
        spark,
        ARCHIVES,
        [(i, "a.zip", ts("2023-01-01"), content) for i, content in enumerate(contents)],
    )


def read_files_recursively(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("piece_bytes", [16, 1 << 20])
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_archive_lines_are_independent_of_chunk_size(
    spark, request, tables, piece_bytes
):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (row[0], *line)
        for row in read_table_rows(data_dir, ARCHIVES)
        for line in plain.read_archive_lines(row[3])
    ]
    assert_same_rows(
        archives.extract_archive_lines(
            read_table(spark, data_dir, ARCHIVES), piece_bytes
        ),
        expected,
    )


@pytest.mark.parametrize("kept_bytes", [0, 1 << 20])
def test_large_member_is_streamed_in_bounded_chunks(kept_bytes):
    body = f"{CSV_HEADER}\n" + '1,A,"two\nlines",1,,,,\n' * 20_000
    chunks = [
        chunk
        for _, chunk in csv_pieces(create_zip(("big.csv", body)), 4096, kept_bytes)
    ]
    assert b"".join(chunks) == body.encode()
    assert max(map(len, chunks)) < 2 * 4096


def test_pickled_tasks_run_without_package_installed(tmp_path):
    task = cloudpickle.dumps(partial(csv_pieces, create_zip(("a.csv", "header"))))
    script = "import pickle, sys; sys.modules['tillstar'] = None; print(list(pickle.load(sys.stdin.buffer)()))"
    output = subprocess.run(
        [sys.executable, "-c", script],
        input=task,
        capture_output=True,
        cwd=tmp_path,
        check=True,
    )
    assert output.stdout.strip() == b"[(True, b'header')]"


def test_corrupt_member_makes_whole_archive_unreadable(spark):
    valid_zip = create_zip(
        ("a.csv", f"{CSV_HEADER}\n{RECORD}\n"),
        ("notes.txt", "some notes to be damaged"),
    )
    offset = valid_zip.index(b"notes.txt") + len("notes.txt") + 3
    corrupt_zip = (
        valid_zip[:offset] + bytes([valid_zip[offset] ^ 0xFF]) + valid_zip[offset + 1 :]
    )
    archives_df = create_archives_df(spark, valid_zip, corrupt_zip)
    unreadable = archives.find_unreadable_archives(
        archives_df, archives.extract_archive_chunks(archives_df)
    )
    assert collect_rows(unreadable.select("archive_id", "content")) == [
        (1, corrupt_zip)
    ]
    assert [
        row[0] for row in collect_rows(archives.extract_archive_lines(archives_df))
    ] == [0]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_manifest_lists_files_duplicates_and_unreadable_archives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    members_by_id = {
        row[0]: plain.read_zip_members(row[3])
        for row in read_table_rows(data_dir, ARCHIVES)
    }
    content_counts = Counter(
        data for members in members_by_id.values() for _, data in members or []
    )
    expected = [
        (key, "", "unreadable", None, None, None)
        for key, members in members_by_id.items()
        if members is None
    ]
    expected += [
        (
            key,
            name,
            "extracted",
            len(data),
            hashlib.sha256(data).hexdigest(),
            content_counts[data],
        )
        for key, members in members_by_id.items()
        for name, data in members or []
    ]
    assert_same_rows(queries.unpack_archives(spark, data_dir), expected)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_unpack_preserves_member_content_and_is_idempotent(spark, tmp_path):
    content = create_zip(
        ("a.txt", "old"),
        ("in/", ""),
        ("in/é b.csv.gz", b"\x00\xff"),
        ("empty", ""),
        ("a.txt", "new"),
    )
    for _ in range(2):
        archives.unpack(
            create_archives_df(spark, content, b"no zip"),
            str(tmp_path / "landing zone"),
        )
        expected = {"0/a.txt": b"new", "0/in/é b.csv.gz": b"\x00\xff", "0/empty": b""}
        assert read_files_recursively(tmp_path / "landing zone") == expected


def test_unpack_confines_malicious_member_names_to_archive_folder(spark, tmp_path):
    names = [
        "../up",
        "../../../far",
        f"{tmp_path}/absolute",
        "a/../b",
        "..",
        "c:\\d",
        "x",
        "x/y",
        "n" * 300,
        "p//q",
    ]
    content = create_zip(*[(name, name) for name in names])
    manifest = archives.unpack(
        create_archives_df(spark, content), str(tmp_path / "a" / "landing")
    )
    extracted_files = read_files_recursively(tmp_path)
    assert all(path.startswith("a/landing/0/") for path in extracted_files)
    assert sorted(extracted_files.values()) == sorted(name.encode() for name in names)
    assert sorted(row[1] for row in collect_rows(manifest)) == sorted(names)


def test_escaped_member_name_is_still_detected_as_csv():
    assert csv_files.is_csv(landing_path("../lines.CSV", set()))


def test_read_archives_finds_zip_files_recursively(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "ONE.ZIP").write_bytes(
        create_zip(("a.csv", f"{CSV_HEADER}\n{RECORD}"))
    )
    (tmp_path / "readme.txt").write_text("not an archive")
    archives_df = archives.read_archives(spark, str(tmp_path))
    assert archives_df.dtypes == create_df(spark, ARCHIVES, []).dtypes
    assert (
        archives.extract_archive_lines(archives_df).count() == archives_df.count() == 1
    )


def test_reads_csv_with_header_using_inferred_and_explicit_schemas(spark, tmp_path):
    body = (
        f'{CSV_HEADER}\r\n{RECORD}\r\nC2,007,"CRÈME ""A\\B"", OAK",-1,junk,3,,Spain\r\n'
    )
    (tmp_path / "lines.csv").write_bytes(body.encode("latin-1"))
    expected = [
        ("1001", "A1", "RED MUG", 6, "3/4/2023 9:15", 2.5, 10, "France"),
        ("C2", "007", 'CRÈME "A\\B", OAK', -1, "junk", 3.0, None, "Spain"),
    ]
    inferred = csv_files.read_csv_inferred(spark, str(tmp_path), encoding="ISO-8859-1")
    assert inferred.columns == CSV_HEADER.split(",")
    assert_same_rows(inferred, expected)
    assert_same_rows(
        csv_files.read_raw_lines(spark, str(tmp_path), encoding="ISO-8859-1"), expected
    )


@pytest.mark.parametrize(
    "name", ['MUG, 14" RED', "RED\nMUG", "RED\r\nMUG", f"{RECORD}\n" * 60], ids=range(4)
)
def test_large_raw_file_is_partitioned_regardless_of_field_content(
    spark, tmp_path, name
):
    record = RECORD.replace("RED MUG", '"' + name.replace('"', '""') + '"')
    (tmp_path / "lines.csv").write_text(
        "\ufeff" + "\n".join([CSV_HEADER, *[record] * 200]), encoding="utf-8"
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(record) * 29 + 7)}
    ):
        lines = csv_files.read_raw_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        assert collect_rows(lines.select("description")) == [(name,)] * 200


def test_raw_file_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        CSV_HEADER.replace("InvoiceNo,StockCode", "StockCode,InvoiceNo") + f"\n{RECORD}"
    )
    with pytest.raises(PySparkException, match="header does not conform"):
        csv_files.read_raw_lines(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "endings", [["\n"], ["\r\n"], ["\r\n", "\n", "\r\n\r\n", "\n\n"]]
)
def test_staging_folder_matches_staged_records_table(
    spark, awkward_dir, tmp_path, endings
):
    records = [text for _, text in read_table_rows(awkward_dir, STAGED_RECORDS)]
    (tmp_path / "part.csv").write_bytes(
        "".join(map(str.__add__, records, endings * len(records))).encode()
    )
    from_table = staged.staged_lines(read_table(spark, awkward_dir, STAGED_RECORDS))
    assert_same_rows(
        staged.read_staging_folder(spark, str(tmp_path)), collect_rows(from_table)
    )


def test_parse_staged_lines_strips_byte_order_marks_and_line_endings(spark):
    records = create_df(
        spark, STAGED_RECORDS, [(1, "\ufeff1,A,,,,,,France\r\n"), (2, "\r\n"), (3, "")]
    )
    assert collect_rows(staged.staged_lines(records)) == [
        ("1", "A", None, None, None, None, None, "France", False)
    ]


def test_undecodable_bytes_and_stray_quotes_do_not_affect_other_records(spark):
    content = b'InvoiceNo,Description\n1,bad \xff byte\n2,14" plate\n3,fine\n'
    lines = exports.parse_export_lines(
        create_df(spark, EXPORT_FILES, [(1, "a.csv", ts("2023-01-01"), None, content)])
    )
    expected = [("1", "bad \ufffd byte"), ("2", '14" plate'), ("3", "fine")]
    assert_same_rows(lines.select("invoice_no", "description"), expected)


@given(text=st.text('a,"\r\n', max_size=40), step=st.integers(1, 9))
def test_file_records_are_independent_of_split_points(tmp_path_factory, text, step):
    def parse_records(chunks):
        return [
            record
            for chunk in chunks
            for record in re.findall(csv_text.RECORD_PATTERN, chunk)
            if record
        ]

    path = tmp_path_factory.getbasetemp() / "spans.csv"
    fs = LocalFileSystem()
    split_points = [SplitPoint(0, False)]
    path.write_bytes(text.encode())
    for start, end in pairwise([*range(0, len(text), step), len(text)]):
        split_points.append(
            SplitPoint(
                end,
                scan_span_quote_states(fs, str(path), start, end)[
                    split_points[-1].in_quotes
                ],
            )
        )
    chunks = [
        row[2]
        for span in pairwise(split_points)
        for row in file_pieces(fs, str(path), span, "UTF-8")
    ]
    assert parse_records(chunks) == parse_records([text])


def test_reads_mixed_line_endings_and_gzip_with_or_without_schema_inference(
    spark, tmp_path
):
    body = f'{CSV_HEADER}\r\n1,A,"two\r\nlines",1,x,2.5,7,France\n2,B,"a\nb",2,y,1.5,8,\r\n\r\n3,C, c ,3,z,0.5,9,Spain'
    (tmp_path / "_late.csv").write_bytes(body.encode())
    (tmp_path / "more.csv.gz").write_bytes(gzip.compress(body.encode()))
    (tmp_path / "_SUCCESS").write_text("no data")
    expected = [
        ("two\r\nlines", 1, "France"),
        ("a\nb", 2, None),
        (" c ", 3, "Spain"),
    ] * 2
    for reader in (csv_files.read_raw_lines, csv_files.read_csv_inferred):
        assert_same_rows(
            reader(spark, str(tmp_path)).select("description", "quantity", "country"),
            expected,
        )


def test_multi_file_export_round_trips_with_schema_inference(
    spark, small_dir, tmp_path
):
    lines = read_table(spark, small_dir, INVOICE_LINES).drop("received_at")
    export_csv(lines.repartition(3), str(tmp_path), EXTERNAL_NAMES)
    assert_same_rows(
        csv_files.read_csv_inferred(spark, str(tmp_path)),
        collect_rows(lines.replace("", None)),
    )
