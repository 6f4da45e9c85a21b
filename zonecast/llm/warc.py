"""Read and write WARC 1.1 archives, storing duplicate payloads once and referencing them with revisit records.

A *capture* is a fetched page: ``page_id, url, captured_at, http_headers, payload``. A *record* is
its representation in an archive. Shuffles keyed on the payload digest carry header fields only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
)

from zonecast.errors import DataError
from zonecast.llm.execution import arrow_schema, map_texts, null_to_empty, stage
from zonecast.operators.lookup import find_hot_keys, skew_join
from zonecast.session import ship_package
from zonecast.sources.files import Folder

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, refers_to_record string,"
    " payload_digest string, http_headers binary, payload binary"
)
CAPTURE_COLUMNS = ("page_id", "url", "captured_at", "http_headers", "payload")

# WARC 1.1 format constants (ISO 28500). The page ID is stored in an extension field.
_VERSION = "WARC/1.1"
_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_BATCH_BYTES = 8 << 20


def page_captures(pages: DataFrame, captured_at: datetime | None = None) -> DataFrame:
    """Convert ``page_id, url, html`` rows to captures timestamped with ``captured_at`` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. A null URL becomes ``about:blank``,
    and line breaks in a URL are percent-encoded. Other columns are ignored.
    """
    url = coalesce("url", lit("about:blank"))
    for character in _CRLF:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = null_to_empty("html").cast("binary")
    return pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("captured_at"),
        format_string(_HTML_HEADERS, octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


def _with_digest_and_record_id(captures: DataFrame) -> DataFrame:
    """Add the payload digest and a name-based UUID, which is deterministic across task retries."""
    captures = captures.select(*CAPTURE_COLUMNS).withColumn(
        "payload_digest", sha1("payload")
    )
    name_hash = md5(concat_ws("\n", "page_id", "url", "captured_at", "payload_digest"))
    uuid = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", uuid)


def mark_revisits(captures: DataFrame, min_payload_bytes: int = 1000) -> DataFrame:
    """Add ``record_id``, ``payload_digest`` and, for duplicate payloads, a reference to the ``original`` capture.

    Among captures with the same payload, the one with the largest ``page_id`` is the original. Null IDs
    rank lowest, and ties are broken by record ID. Payloads below ``min_payload_bytes`` are not deduplicated
    because they are cheaper to store than to reference. Duplicate input rows produce identical records.
    """
    records = _with_digest_and_record_id(captures)
    record_ref = struct("page_id", "record_id", "url", "captured_at").alias("own")
    headers = stage(
        records.filter(octet_length("payload") >= min_payload_bytes).select(
            "payload_digest", record_ref
        )
    )
    originals = headers.groupBy("payload_digest").agg(
        F.max("own").alias("original"), count("*").alias("count")
    )
    originals = stage(originals.filter("count > 1"))
    revisits = skew_join(
        headers,
        originals,
        ["payload_digest"],
        hot=find_hot_keys(originals, ["payload_digest"]),
    )
    revisits = stage(
        revisits.filter("own != original")
        .select("own.record_id", "original")
        .distinct()
    )
    return records.join(revisits, "record_id", "left")


def _serialize_records(records: DataFrame) -> DataFrame:
    """Serialize each record to a binary ``text`` column, regenerating all WARC headers."""
    is_revisit = col("original").isNotNull()
    block = when(is_revisit, col("http_headers")).otherwise(
        concat("http_headers", "payload")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("captured_at"),
        "WARC-Target-URI": col("url"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.captured_at"),
        "WARC-Truncated": when(is_revisit, "length"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1("block")),
        _PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws(_CRLF, lit(_VERSION), *lines).cast("binary")
    record = concat(header, lit(_BLANK_LINE), "block", lit(_BLANK_LINE))
    return records.withColumn("block", block).select(record.alias("text"))


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended first.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 1000,
    file_records: int = 5000,
) -> None:
    """Write deduplicated ``*.warc.gz`` files, one gzip member per record, to a directory that must not exist yet.

    Members are written by Spark's text writer, with each member's trailing zero byte as the line
    separator. This works on any Hadoop file system, and failed tasks leave no partial output.
    Empty input produces archives with no records.
    """

    def compress_batch(batch: pa.RecordBatch) -> list[list[bytes]]:
        return [
            [
                _gzip_without_trailing_zero(record)
                for record in batch["text"].to_pylist()
            ]
        ]

    compressed = map_texts(
        _serialize_records(mark_revisits(captures, min_payload_bytes)),
        compress_batch,
        "member binary",
    )
    compressed.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", file_records
    ).text(path, lineSep="\0")
    folder = Folder(captures.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.child(name).move_to(
                folder.child(f"{name.removesuffix('.txt')}.warc.gz")
            )


def _iter_record_blocks(
    archive: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for first_line in filter(bytes.strip, archive):
        fields = {}
        while line := archive.readline().decode(errors="replace").rstrip(_CRLF):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.removeprefix(" ")
        length = fields.get("content-length", "").strip()
        if not first_line.startswith(b"WARC/") or not length.isdecimal():
            raise DataError(f"{path} holds something that is not a WARC record")
        if len(block := archive.read(int(length))) < int(length):
            raise DataError(f"{path} ends inside a record")
        yield fields, block


def _declared_digest(fields: dict[str, str]) -> str | None:
    """Return the header's SHA-1 payload digest as hex, if present. Crawlers encode it as hex or Base32."""
    match = re.fullmatch(
        "sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))",
        fields.get("warc-payload-digest", "").lower(),
    )
    return match and (match[1] or base64.b32decode(match[2], casefold=True).hex())


def _parse_records(content: bytes, path: str) -> Iterator[dict]:
    archive = io.BytesIO(content)
    for fields, block in _iter_record_blocks(
        gzip.open(archive) if content.startswith(_GZIP_MAGIC) else archive, path
    ):
        if (record_type := fields.get("warc-type")) in ("response", "revisit"):
            status_and_headers, blank_line, payload = block.partition(_BLANK_LINE)
            page_id = fields.get(_PAGE_ID_FIELD.lower())
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(page_id) if page_id else None,
                "url": fields.get("warc-target-uri"),
                "captured_at": fields.get("warc-date"),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_digest": (
                    hashlib.sha1(payload).hexdigest()
                    if record_type == "response"
                    else _declared_digest(fields)
                ),
                "http_headers": status_and_headers + blank_line,
                "payload": payload,
            }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a directory's ``*.warc`` and ``*.warc.gz`` files.

    The result follows ``RECORD_SCHEMA``. Digests are computed from the payload for responses and taken
    from the header for revisits. Each task holds one whole file in memory, in its on-disk form.
    A corrupt file fails the job.
    """
    ship_package(spark)
    schema = arrow_schema(RECORD_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for record in _parse_records(content.as_py(), file_path.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record["http_headers"]) + len(
                        record["payload"]
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(parse_batches, RECORD_SCHEMA)


def _with_referred_record(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill a null ``refers_to_record`` from the response with the same digest and the largest page ID."""
    original_id = F.max(struct("page_id", "record_id"))["record_id"].alias(
        "refers_to_record"
    )
    unresolved = revisits.filter("refers_to_record IS NULL").drop("refers_to_record")
    by_digest = skew_join(
        unresolved,
        responses.groupBy("payload_digest").agg(original_id),
        ["payload_digest"],
        "left",
    )
    return revisits.filter("refers_to_record IS NOT NULL").unionByName(stage(by_digest))


def resolve_revisits(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """Join each revisit to its original response by record ID, or by payload digest if it references no ID.

    The revisit inherits the response's ``payload_digest``, ``payload_bytes`` and, if ``with_payload`` is set,
    ``payload``. ``refers_to`` holds the response's page ID. All are null if the response is not in ``records``.
    """
    records = records.withColumn("payload_bytes", octet_length("payload").cast("long"))
    records = stage(records if with_payload else records.drop("payload"))
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    originals = originals.dropDuplicates(["refers_to_record"])
    revisits = _with_referred_record(revisits, responses).drop(*payload_cols)
    resolved = skew_join(revisits, originals, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    min_payload_bytes: int = 1000,
) -> None:
    """Rewrite archives with deduplicated payloads. Fails if a revisit's original response is missing."""
    missing_error = raise_error(
        concat_ws(" ", lit("no response found for revisit"), "record_id")
    )
    captures = resolve_revisits(read_archives(spark, source_path)).withColumn(
        "payload", coalesce("payload", missing_error)
    )
    write_archives(captures, target_path, min_payload_bytes)
