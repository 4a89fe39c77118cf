import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_format import serialize_record, recover_records
from tests.llm.corpus import documents, generate_text, records
from tests.support import to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-01-01T12:00:00Z",
    }
    return serialize_record(
        fields, generate_text(number, 60).encode() if block is None else block
    )


def stretches(content, max_record_bytes=1 << 20):
    segments = list(
        recover_records(io.BytesIO(content), len(content), max_record_bytes)
    )
    byte_ranges = sorted(
        {(segment.offset, segment.offset + segment.length) for segment in segments}
    )
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    return segments


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncation_at_any_byte_loses_only_the_truncated_record(pack):
    first, middle, last = (pack(record(number)) for number in range(3))
    for truncated_length in range(1, len(middle)):
        segments = stretches(first + middle[:truncated_length] + last)
        assert [(segment.length, segment.fault is None) for segment in segments] == [
            (len(first), True),
            (truncated_length, False),
            (len(last), True),
        ], truncated_length


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_rejects_corrupt_blocks_and_recovers_later_records(pack):
    # Simulate corruption: one flipped byte, followed by noise containing false record start markers.
    rng = random.Random(0)
    blocks = {generate_text(number, 60).encode() for number in range(3)}
    noise = (
        rng.randbytes(20_000)
        + b"\x1f\x8b\x08\x00WARC/1.0\r\nno header\r\n\r\n"
        + rng.randbytes(50)
    )
    for offset in range(0, len(pack(record(1))), 3):
        corrupted = bytearray(pack(record(1)))
        corrupted[offset] ^= 0x41
        segments = stretches(pack(record(0)) + corrupted + noise + pack(record(2)))
        recovered = {segment.record.block for segment in segments if segment.record}
        assert blocks - {generate_text(1, 60).encode()} <= recovered <= blocks


def test_handles_nested_records_multi_record_gzip_members_and_oversized_records():
    nested = record(0, record(1) + gzip.compress(record(2)))
    segments = stretches(
        nested
        + gzip.compress(record(3) + record(4))
        + gzip.compress(record(5, bytes(9000))),
        5000,
    )
    ids_or_errors = [
        segment.fault or segment.record.fields["warc-record-id"][-2]
        for segment in segments
    ]
    assert ids_or_errors == [*"034", "record too large"]
    assert stretches(b"") == []


def test_streams_records_from_single_gzip_member():
    block = bytes(100_000)
    archive = gzip.compress(
        b"".join(record(number, block) for number in range(300)), compresslevel=0
    )
    tracemalloc.start()
    try:
        segments = recover_records(io.BytesIO(archive), len(archive), 2 * len(block))
        assert [
            segment.fault or segment.record.block == block for segment in segments
        ] == [True] * 300
        assert tracemalloc.get_traced_memory()[1] < len(archive) / 4
    finally:
        tracemalloc.stop()


def test_invalid_records_do_not_affect_others_in_same_gzip_member():
    # Simulate one corrupt record and one oversized record.
    corrupted = record(1, b"sound").replace(b"sound", b"wrong")
    oversized = record(3, bytes(2 << 20))
    segments = stretches(
        gzip.compress(record(0) + corrupted + record(2) + oversized + record(4)), 5000
    )
    ids_or_errors = [
        segment.fault or segment.record.fields["warc-record-id"][-2]
        for segment in segments
    ]
    assert ids_or_errors == ["0", "wrong block digest", "2", "record too large", "4"]


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("following", [[], [9]])
def test_truncated_gzip_member_yields_complete_records_once(level, following):
    # Simulate truncation by dropping the end of the gzip member.
    truncated = gzip.compress(b"".join(map(record, range(5))), compresslevel=level)[
        :-60
    ]
    segments = stretches(
        truncated + b"".join(gzip.compress(record(number)) for number in following)
    )
    record_ids = [
        segment.record and int(segment.record.fields["warc-record-id"][-2])
        for segment in segments
    ]
    assert record_ids == [0, 1, 2, 3, None, *following]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_long_header_in_full(pack):
    url = "http://a.example/" + "%C3%BC" * 40_000
    long_header_record = record(0).replace(
        b"WARC-Date", f"WARC-Target-URI: {url}\r\nWARC-Date".encode()
    )
    (segment,) = stretches(pack(long_header_record))
    assert segment.fault is None and segment.record.fields["warc-target-uri"] == url


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path, as_on_a_cluster):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 600_000)
    rows = [
        (1, "http://a.example/ü b\r\nWARC-Type: x", large_html),
        (9, None, large_html),
        (-4, "", large_html),
        (2, "u", small_html),
    ]
    rows += [
        (3, "u", small_html),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", huge_html),
        (8, "u", "WARC/1.1\r\n\r\n\x00"),
    ]
    rows += [(page_id, "u", large_html + "!") for page_id in range(100, 400)]
    documents(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    revisit_targets = {1: 9, -4: 9} | dict.fromkeys(range(100, 399), 399)
    record_types = dict.fromkeys(revisit_targets, "revisit")
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert to_sorted_tuples(archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            record_types.get(page_id, "response"),
            revisit_targets.get(page_id),
            None,
        )
        for page_id, data in payloads
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_corrupt_archive_and_reports_skipped_bytes(spark, tmp_path, compress):
    rows = [
        (1, "http://a.example/ü b", "<p>one</p>"),
        (None, None, "x" * 1000),
        *[(2, "u", "x" * 1000)] * 2,
    ]
    pages = documents(spark, rows, PAGES_SCHEMA).withColumn("payload", F.lit(1))
    archive_dir = tmp_path / "crawl 100% ü"
    assert write_archives(pages, str(archive_dir), NOON, compress=compress) == 4
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir), NOON)
    archive = min(archive_dir.iterdir())
    archive.write_bytes(b"made-up damage" + archive.read_bytes())

    records_df = read_archives(spark, str(archive_dir))
    expected = [
        ("about:blank", b"x" * 1000),
        ("http://a.example/%C3%BC%20b", b"<p>one</p>"),
        *[("u", b"x" * 1000)] * 2,
    ]
    assert to_sorted_tuples(
        records_df.where("fault IS NOT NULL"), "offset", "length", "fault"
    ) == [(0, 14, "no version line")]
    assert to_sorted_tuples(
        records_df.where("fault IS NULL"),
        "url",
        "payload",
        "record_type",
        "captured_at",
    ) == [(url, html, "response", "2020-01-01T12:00:00Z") for url, html in expected]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path), NOON) == 0
    assert records(read_archives(spark, str(tmp_path))) == []
