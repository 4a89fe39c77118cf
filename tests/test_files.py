import codecs
import csv
import io
import os
import random
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.plans.bulk_copy import copy_csv, copy_landing_files
from tallyhouse.plans.loan_chain import stage_landing_files
from tallyhouse.plans.queries import copy_deal_files, mixed_encoding_scan
from tallyhouse.plans.report_files import export_report, import_report
from tallyhouse.schemas import DEALS, LANDING_FILES, PRODUCTS, REPORT, REPORT_COPY
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.extract_files import read_extract_lines
from tallyhouse.sources.landing import read_landing_folder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_audit_log,
    make_dataframe,
    to_sorted_tuples,
    read_published_table,
    get_sample_dir,
    session_settings,
    read_input_rows,
    write_tables,
)

BYTE_ORDER_MARKS = {
    "UTF-8": codecs.BOM_UTF8,
    "UTF-16LE": codecs.BOM_UTF16_LE,
    "UTF-16BE": codecs.BOM_UTF16_BE,
}
DEAL_TEXT = 'header\r\n\r\n 1 ,N1,"Заём ""А"",\r\nвторой", -1.000000005 ,2,3,4,2018-01-31,5,6, CARD ,,\n'


def parse_records_in_python(data_dir):
    for file in read_input_rows(data_dir, LANDING_FILES):
        content = file["file_bytes"]
        encoding = next(
            (name for name, bom in BYTE_ORDER_MARKS.items() if content.startswith(bom)),
            None,
        )
        if encoding is None:
            encoding = "windows-1251"
            with suppress(UnicodeDecodeError):
                codecs.getincrementaldecoder("utf-8")().decode(
                    content[:10_240], final=len(content) < 10_240
                )
                encoding = "UTF-8"
        text = content.decode(encoding, errors="replace").removeprefix("\ufeff")
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        yield from (
            (file["file_id"], index, encoding, fields)
            for index, fields in enumerate(records)
            if index
        )


def cast_in_python(text, data_type):
    pattern = {"bigint": r"-?\d+", "date": r"\d{4}-\d\d-\d\d"}.get(
        data_type, r"-?\d{1,15}(\.\d+)?"
    )
    if not text or data_type == "string":
        return text or None
    if (
        not re.fullmatch(f" *{pattern} *", text, re.ASCII)
        or data_type == "bigint"
        and not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    if data_type == "date":
        return date.fromisoformat(text.strip())
    return (
        int(text)
        if data_type == "bigint"
        else Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    )


@pytest.fixture(params=["sample", "odd"])
def landing_dir(request, tmp_path):
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    # Synthetic data: the same text in every encoding, followed by empty, truncated, large and malformed files.
    contents = [
        bom + DEAL_TEXT.encode(name)
        for name, bom in [*BYTE_ORDER_MARKS.items(), ("utf-8", b""), ("cp1251", b"")]
    ]
    contents += [
        b"",
        b"header",
        contents[1][:-1],
        DEAL_TEXT.encode("cp1251").replace(b"N1", b"\x98"),
    ]
    contents.append((DEAL_TEXT + DEAL_TEXT[10:] * 5000).encode("cp1251"))
    corruptions = [
        ("01-31", "02-31"),
        ("01-31", "1-31"),
        (",,\n", ",\n"),
        (",,\n", ",,,"),
        (",2,", ",NA,"),
        (",2,", ", ,"),
    ]
    contents += [
        (DEAL_TEXT + DEAL_TEXT[10:].replace(*corruption)).encode()
        for corruption in corruptions
    ]
    return write_tables(
        tmp_path,
        {
            LANDING_FILES: [
                (file_id, "deals.csv", content)
                for file_id, content in enumerate(contents)
            ]
        },
    )


def test_landing_file_parsing_matches_python_csv_module(spark, landing_dir):
    expected = [
        (*metadata, *(text or None for text in fields))
        for *metadata, fields in parse_records_in_python(landing_dir)
    ]
    schema = ", ".join(
        [
            "file_id bigint, record_no bigint",
            *(f"{name} string" for name in ["encoding", *DEALS.columns]),
        ]
    )
    assert_same_rows(
        mixed_encoding_scan(spark, landing_dir), make_arrow_table(schema, expected)
    )


def test_each_landing_file_is_copied_atomically(spark, landing_dir):
    records_by_file = defaultdict(list)
    for file_id, _, _, fields in parse_records_in_python(landing_dir):
        records_by_file[file_id].append(fields)
    expected = [tuple(row.values()) for row in read_input_rows(landing_dir, DEALS)]
    for records in records_by_file.values():
        with suppress(ValueError):
            expected += [
                [
                    cast_in_python(t, f.type)
                    for t, f in zip(record, DEALS.fields, strict=True)
                ]
                for record in records
            ]
    assert_same_rows(
        copy_deal_files(spark, landing_dir), make_arrow_table(DEALS.ddl, expected)
    )


def test_folder_copy_reports_rejected_files(spark, warehouse, tmp_path):
    (tmp_path / "good.csv").write_bytes(DEAL_TEXT.encode("cp1251"))
    (tmp_path / "bad.csv").write_bytes(DEAL_TEXT.replace("01-31", "02-31").encode())
    rejected_df = copy_landing_files(
        warehouse, read_landing_folder(spark, str(tmp_path)), DEALS
    )
    assert to_sorted_tuples(rejected_df, "file_name", "reason") == [
        ("bad.csv", "record 1: unreadable deal_start_date")
    ]
    assert to_sorted_tuples(warehouse.read(DEALS), "deal_name") == [
        ('Заём "А",\r\nвторой',)
    ]


def test_extract_line_order_is_preserved_across_splits_and_encodings(spark, tmp_path):
    lines = [f"{number};Счёт" if number % 50 else "" for number in range(1, 400)]
    for index, (encoding, bom) in enumerate(
        [*BYTE_ORDER_MARKS.items(), ("utf-8", b""), ("cp1251", b"")]
    ):
        path = tmp_path / f"выписка {9 - index}.csv"
        path.write_bytes(bom + "\r\n".join([encoding, *lines]).encode(encoding))
        os.utime(path, (1000 + index, 1000 + index))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = to_sorted_tuples(
            read_extract_lines(spark, str(tmp_path), "some_table"),
            "file_no",
            "line_no",
            "line_text",
        )
    assert [row[1:] for row in actual] == [
        line
        for encoding in [*BYTE_ORDER_MARKS, "utf-8", "cp1251"]
        for line in enumerate([encoding, *lines], start=1)
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "windows-1251", "KOI8-R", "UTF-16LE"])
def test_read_csv_uses_explicit_encoding(spark, tmp_path, encoding):
    (tmp_path / "codes.csv").write_bytes(
        'код;name\n036;"Доллар; ""А"""\n'.encode(encoding)
    )
    df = read_csv(spark, str(tmp_path), encoding=encoding)
    assert (df.columns, to_sorted_tuples(df)) == (
        ["код", "name"],
        [("036", 'Доллар; "А"')],
    )
    assert (
        to_sorted_tuples(
            read_csv(spark, str(tmp_path), encoding=encoding, infer_types=True)
        )[0][0]
        == 36
    )


def test_bulk_copy_fails_on_single_malformed_value(warehouse, tmp_path):
    (tmp_path / "products.csv").write_text(
        "a,b,c,d\n1,Card,2018-01-01,\nx,Loan,2018-01-01,\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        copy_csv(warehouse, str(tmp_path), PRODUCTS)
    assert warehouse.read(PRODUCTS).isEmpty()


def test_report_export_import_round_trip(spark, warehouse, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("older")
    assert export_report(warehouse, str(path)) == 0 and path.read_text() == "older"
    assert read_audit_log(warehouse, "form_101_export")[-1][0] == "NO_DATA"

    labels = [
        (None, "00417", " "),
        ("Б", ' 4;"0', "\\"),
        ("#", "4\r\n0", "\n"),
        ("N", "NULL", "\r"),
    ]
    report_df = make_dataframe(
        spark,
        REPORT,
        [
            ("2018-01-01", "2018-01-31", *label, *["-0.00000001", "0"] * 12)
            for label in labels
        ],
    )
    warehouse.replace(REPORT, report_df)
    assert export_report(warehouse, str(path)) == 4
    assert path.read_bytes().startswith(b"from_date;to_date;chapter;")
    import_report(warehouse, str(path))
    assert_same_rows(warehouse.read(REPORT_COPY), report_df)

    path.write_bytes(path.read_bytes().replace(b"00417", b"00418"))
    import_report(warehouse, str(path))
    assert_same_rows(
        warehouse.read(REPORT_COPY),
        report_df.union(report_df.replace("00417", "00418")),
    )


def test_report_import_maps_columns_by_name_and_rejects_missing_column(
    warehouse, tmp_path
):
    path = tmp_path / "report.csv"
    values = ["2018-01-01", "2018-01-31", "А", "00417", "П", *map(str, range(24))]
    path.write_text(
        f"{';'.join(REPORT.columns[::-1]).upper()}\n{';'.join(values[::-1])}\n"
    )
    import_report(warehouse, str(path))
    path.write_text(f"{';'.join(REPORT.columns[:-1])}\n{';'.join(values[:-1])}\n")
    with pytest.raises(ValueError, match="header"):
        import_report(warehouse, str(path))
    assert to_sorted_tuples(warehouse.read(REPORT_COPY)) == [(*values[:5], *range(24))]


def test_quoted_line_breaks_are_preserved_across_splits(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        "a",
        "",
        '5" disk',
        '"b,c"',
        '"one\r\ntwo"',
        '"\n\n"',
        '"""\n,"""',
        '"' + "Заём\n" * 200 + '"',
    ]
    records = [
        ",".join(rng.choices(fields, weights=[9, 9, 9, 9, 9, 9, 9, 1], k=3))
        for _ in range(200)
    ]
    (tmp_path / "deals.csv").write_bytes("\r\n".join(records).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = to_sorted_tuples(
            read_extract_lines(spark, str(tmp_path), "some_table", ","),
            "line_no",
            "line_text",
        )
    assert [text for _, text in actual] == records


def test_invalid_byte_affects_detected_encoding_only_within_first_10_kib(
    spark, tmp_path
):
    # Synthetic data: UTF-8 files with one invalid byte, either at the end of the sniffed prefix or just past it.
    valid_prefix = ("Счёт\n" * 1137).encode() + b"123456"
    for index, padding in enumerate([b"", b"7"]):
        (path := tmp_path / f"{index}.csv").write_bytes(
            valid_prefix + padding + b"\xff\n"
        )
        os.utime(path, (index + 1, index + 1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = read_extract_lines(spark, str(tmp_path), "some_table").where(
            "line_no > 1136"
        )
    expected = ["Счёт".encode().decode("cp1251"), "123456я", "Счёт", "1234567\ufffd"]
    assert (
        len(valid_prefix) == 10_239
        and [row[-1] for row in to_sorted_tuples(lines_df)] == expected
    )


def test_explicit_encoding_overrides_detection(spark, warehouse, tmp_path):
    text = 'deal_name,DEAL_RK\r\n"Заём\r\nвторой",1\r\n'
    (tmp_path / "deals.csv").write_bytes(text.encode("koi8-r"))
    lines_df = read_extract_lines(
        spark, str(tmp_path), DEALS.name, ",", encoding="koi8-r"
    )
    assert to_sorted_tuples(lines_df, "line_no", "line_text")[1] == (
        2,
        '"Заём\r\nвторой",1',
    )
    with pytest.raises(ValueError, match="single-byte"):
        read_csv(spark, str(tmp_path), encoding="shift_jis")

    files = [
        (1, "a", text.encode("cp866"), "IBM866"),
        (2, "b", text.encode("utf-16-le"), "UTF-16LE"),
    ]
    files += [
        (3, "c", text.encode("cp1251"), None),
        (4, "d", b"", None),
        (5, "e", b"unknown\n1", "KOI8-R"),
    ]
    staged_df = stage_landing_files(
        warehouse, make_dataframe(spark, f"{LANDING_FILES.ddl}, charset string", files)
    )
    encodings = list(
        enumerate(["IBM866", "UTF-16LE", "windows-1251", "UTF-8", "KOI8-R"], start=1)
    )
    assert to_sorted_tuples(staged_df, "file_id", "encoding", "deal_name") == [
        (*file, "Заём\r\nвторой") for file in encodings[:3]
    ]
    assert (
        to_sorted_tuples(
            read_published_table(warehouse, "logs.landing_encodings"),
            "file_id",
            "encoding",
        )
        == encodings
    )
