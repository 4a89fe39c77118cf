"""Write pages to WARC files and read them back, recovering valid records from corrupt archives.

Tasks stream the files through Arrow filesystems, so the directory may be on a shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import CHUNK_BYTES, pieces
from tallyhouse.llm.steps import StepMaterializer
from tallyhouse.llm.warc_format import (
    BLANK_LINE,
    ArchiveSegment,
    labelled_sha1,
    serialize_record,
    recover_records,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.filesystem import Location

PAGE_URN = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTTP_LENGTH = re.compile(
    rb"^content-length: *([0-9]{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_SEGMENT_SCHEMA = (
    "archive string, offset bigint, length bigint, fault string, record_type string, record_id string, "
    "refers_to string, url string, captured_at string, http_head string, payload binary, payload_bytes bigint, "
    "payload_digest string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
) -> int:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new or empty directory and return the count.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the largest id is stored
    as a response and the others as revisit records that refer to it. Each task writes one file, with one gzip member
    per record if ``compress`` is set. The file gets its final name only once complete, so a retried task overwrites
    its own output.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are
    percent-encoded. A page without an id is always a response. Duplicate rows are all written, other columns are
    ignored, and empty input produces an empty directory.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists() and target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    uri = target.absolute()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **page)
            for chunk in pieces(batches, ["payload"])
            for page in chunk.to_pylist()
        )
        members = (
            (zlib.compress(record, wbits=zlib.MAX_WBITS + 16) for record in records)
            if compress
            else records
        )
        filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
        yield pa.record_batch({"records": [_write_file(uri, filename, members)]})

    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    with StepMaterializer(pages.sparkSession) as steps:
        with_revisits = pages.join(
            _find_revisits(pages, min_revisit_bytes, steps), "page_id", "left"
        )
        return (
            with_revisits.mapInArrow(write_partition, "records bigint")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, recovering all valid records even from corrupt files.

    Each row describes ``length`` bytes at ``offset`` in an ``archive``. A row with a null ``fault`` is a record that
    passed gzip, header, length and digest validation. Any other row is a quarantined byte range, with ``fault`` naming
    the first check that failed. Together the rows cover every byte. A task parses one record at a time; a record whose
    header or block exceeds ``max_record_bytes`` is quarantined.

    Rows from the same gzip member, whatever its size, all report that member's offset and length. If such a member is
    truncated or corrupt, records that can be decompressed and verified against their own digest are still recovered.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the payload. A revisit record has no payload
    and reports the values it declares for the record it ``refers_to``.
    """
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_uri in (
            uri for batch in batches for uri in batch["path"].to_pylist()
        ):
            filesystem, file_path = _resolve_filesystem(archive_uri)
            with filesystem.open_input_file(file_path) as file:
                for segment in recover_records(file, file.size(), max_record_bytes):
                    rows.append(_segment_to_row(archive_uri, segment))
                    buffered_bytes += segment.length + (
                        len(segment.record.block) if segment.record else 0
                    )
                    if buffered_bytes > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, schema)


def _find_revisits(
    pages: DataFrame, min_bytes: int, steps: StepMaterializer
) -> DataFrame:
    """Map each duplicate's ``page_id`` to the page it ``revisits``. Only digests are shuffled, never payloads."""
    candidates = pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = steps.keep(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    per_digest = digests.groupBy("digest").agg(
        F.max("page_id").alias("revisits"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests, steps.keep(per_digest.where("pages > 1")), ["digest"]
    ).where("page_id < revisits")
    return steps.keep(
        duplicates.groupBy("page_id").agg(F.max("revisits").alias("revisits"))
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    revisits: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if page_id is None else f"<{PAGE_URN}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload) + BLANK_LINE
    if revisits is None:
        return serialize_record(fields, http_head + payload)
    return serialize_record(
        fields
        | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{revisits}>",
        },
        http_head,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, "/:@")))


def _write_file(directory_uri: str, filename: str, records: Iterator[bytes]) -> int:
    if (first_record := next(records, None)) is None:
        return 0
    filesystem, directory = _resolve_filesystem(directory_uri)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for record in chain([first_record], records):
            file.write(record)
            count += 1
    filesystem.move(temp_path, f"{directory}/{filename}")
    return count


def _segment_to_row(archive_uri: str, segment: ArchiveSegment) -> dict:
    row = {
        "archive": archive_uri,
        "offset": segment.offset,
        "length": segment.length,
        "fault": segment.fault,
    }
    if segment.record is None:
        return row
    fields, (http_head, payload) = segment.record.fields, segment.record.split_block()
    row |= {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": fields["warc-date"],
        "http_head": http_head.decode("latin-1") or None,
    }
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_head)
        digest = _hex_sha1(fields.get("warc-payload-digest", ""))
        return row | {
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _hex_sha1(labelled_digest: str) -> str | None:
    match = re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", labelled_digest.upper()
    )
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )
