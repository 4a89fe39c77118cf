import codecs
import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import format_as_text, normalize_code, parse_as
from tallyhouse.functions.dates import time_slot, utc_date, utc_midnight
from tallyhouse.functions.delimited import join_fields, split_fields, split_records
from tallyhouse.functions.encodings import SNIFFED_BYTES, decode, detect_encoding
from tallyhouse.functions.money import MONEY, RATE, to_rubles, in_thousands
from tests.support import make_dataframe, to_sorted_tuples, session_settings


def evaluate_expression(spark, data_type, values, expression):
    df = make_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("position", expression(F.col("value")))
        )
    ]


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        ("date", {"1.2.2018": "2018-02-01"}, ["31.02.2018", "1.2.0000"]),
        ("date", {" 01.02.2018 ": "2018-02-01"}, ["1.2.18", "1-2-2018"]),
        (
            "bigint",
            {" -007 ": -7, str(2**63 - 1): 2**63 - 1},
            ["+7", "7.0", "1e3", str(2**63), "7\n", "\u0667"],
        ),
        (
            MONEY,
            {"-0.000000005": Decimal("-0.00000001"), "12": 12},
            ["56,91", ".5", "5.", "1e3", "1" + "0" * 15],
        ),
        (
            "timestamp",
            {"2018-03-11 02:30:00": "2018-03-11 02:30:00"},
            ["2018-03-11", "2018-03-11 24:00:00"],
        ),
    ],
)
def test_parse_as_accepts_only_well_formed_values(
    spark, data_type, readable, unreadable
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate_expression(
            spark,
            "string",
            [*readable, *unreadable],
            lambda text: parse_as(text, data_type, "d.M.yyyy"),
        )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_normalize_code_strips_fraction_and_leading_zeros(spark):
    cases = {
        "643.0": "643",
        "036": "36",
        "000": "0",
        "-0.5": "0",
        "-010": "-10",
        " 810.9 ": "810",
        "RUB": None,
        None: None,
    }
    assert evaluate_expression(spark, "string", cases, normalize_code) == list(
        cases.values()
    )


def test_decimals_are_formatted_without_scientific_notation(spark):
    amounts = ["0.00000000", "-0.00000001", "999999999999999.99999999", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert (
            evaluate_expression(
                spark, MONEY, amounts, lambda value: format_as_text(value, MONEY)
            )
            == amounts
        )


def test_ruble_amounts_are_rounded_once_half_away_from_zero(spark):
    df = make_dataframe(
        spark,
        f"amount {MONEY}, rate {RATE}",
        [("-0.00000001", "0.5"), ("0.00000001", "0.49999999"), ("7", None)],
    )
    assert to_sorted_tuples(df.select(to_rubles("amount", "rate"))) == [
        (Decimal("-0.00000001"),),
        (0,),
        (7,),
    ]
    assert evaluate_expression(spark, MONEY, ["1987", "0.000005"], in_thousands) == [
        Decimal("1.987"),
        Decimal("0.00000001"),
    ]


def test_dates_and_time_slots_use_utc_regardless_of_session_time_zone(spark):
    timestamps = ["1969-12-31 23:59:59.999999", "2018-01-01 00:00:00"]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        day_starts = evaluate_expression(
            spark, "timestamp", timestamps, lambda _: utc_midnight(utc_date("value"))
        )
        assert day_starts == ["1969-12-31 00:00:00", "2018-01-01 00:00:00"]
        assert evaluate_expression(
            spark, "timestamp", timestamps, lambda ts: time_slot(ts, 86_400)
        ) == [-1, 17_532]


def test_join_and_split_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ;"\r\nя\\', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    df = make_dataframe(
        spark,
        "position int, a string, b string, c string",
        [(n, *fields) for n, fields in enumerate(records)],
    )
    line_col = join_fields(map(F.col, "abc"), ";")
    parsed_col = split_fields(
        split_records(F.concat(line_col, F.lit("\r\n\n")), ";")[0], ";"
    )
    for (_, text, fields), original in zip(
        to_sorted_tuples(df.select("position", line_col, parsed_col)),
        records,
        strict=True,
    ):
        assert (
            fields
            == original
            == next(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        )


def test_long_quoted_field_is_not_truncated(spark):
    record = '1,"' + 'x""' * 100_000 + '",2'
    lengths = evaluate_expression(
        spark,
        "string",
        [record],
        lambda text: F.length(split_fields(split_records(text, ",")[0], ",")[1]),
    )
    assert lengths == [200_000]


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16LE", "UTF-16BE", "windows-1251"])
def test_decoding_malformed_bytes_matches_python(spark, encoding):
    # Synthetic data: random sequences of lead, continuation and invalid bytes.
    rng = random.Random(2)
    contents = [
        bytes(
            rng.choices(b"A\x00\x80\x98\xbf\xd0\xd8\xdc\xe0\xed\xf0\xfe\xff", k=n % 9)
        )
        for n in range(2000)
    ]
    expected = [
        content.decode(encoding, errors="replace").removeprefix("\ufeff")
        for content in contents
    ]
    assert (
        evaluate_expression(
            spark, "binary", contents, lambda content: decode(content, F.lit(encoding))
        )
        == expected
    )


def test_encoding_is_detected_from_bom_and_leading_bytes(spark):
    padding = b"a" * SNIFFED_BYTES
    cases = {
        b"": "UTF-8",
        "Заём".encode("cp1251"): "windows-1251",
        "я".encode()[:1]: "windows-1251",
        codecs.BOM_UTF8 + b"\xff": "UTF-8",
        codecs.BOM_UTF16_LE: "UTF-16LE",
        codecs.BOM_UTF16_BE + b"\x00a": "UTF-16BE",
        padding + b"\xff": "UTF-8",
        padding[1:] + b"\xff": "windows-1251",
    }
    cases |= {
        padding[offset:] + char.encode(): "UTF-8"
        for offset in (1, 2, 3)
        for char in "я\u0800\ud7ff\U00010000\U0010ffff"
    }
    assert evaluate_expression(spark, "binary", cases, detect_encoding) == list(
        cases.values()
    )
