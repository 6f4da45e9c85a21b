"""Tests that archives are valid WARC, deduplicate payloads and round-trip every page. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.rows import make_df, values
from zonecast.llm import warc
from zonecast.llm.queries import archived_pages

SHARED, SMALL = "é" * 500, "s" * 999
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", SHARED)
        for page_id in (3, 9, 5, None)
    ),
    (5, "https://example.org/5", SHARED),
    *((page_id, "https://example.org/small", SMALL) for page_id in (10, 11)),
    (12, None, None),
    (13, "https://example.org/\r\nWARC-Type: forged", ""),
    (
        14,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (15, "https://example.org/huge", "h" * (17 << 20)),
]


def make_captures_df(rows):
    pages_df = with_conflicting_columns(
        make_df("page_id long, url string, html string", rows)
    )
    return warc.page_captures(pages_df, datetime(2024, 7, 1, tzinfo=UTC))


def read_gzip_members(archive_dir) -> list[bytes]:
    """Decompress the non-empty gzip members of all archives, independently of the reader under test."""
    members = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return list(filter(None, members))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(make_captures_df(PAGES), str(path), file_records=3)
    return path


def test_each_gzip_member_is_one_record_with_correct_length_and_digest(folder):
    records = []
    for member in read_gzip_members(folder):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        records.append(fields := dict(line.split(": ", 1) for line in lines))
        assert (version, len(fields), body[-4:]) == (
            "WARC/1.1",
            len(lines),
            b"\r\n\r\n",
        )
        assert int(fields["Content-Length"]) == len(body) - 4
        assert (
            fields["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(body[:-4]).hexdigest()}"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
    (original,) = [record for record in records if record.get("Page-ID") == "9"]
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(records), len(revisits)) == (len(PAGES), 4)
    for revisit in revisits:
        assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
    assert sum(SHARED.encode() in member for member in read_gzip_members(folder)) == 1


def test_resolve_revisits_restores_all_payloads(spark, folder):
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(folder)))
    expected = Counter(
        (page_id, (html or "").encode(), 9 if html == SHARED and page_id != 9 else None)
        for page_id, _, html in PAGES
    )
    assert (
        Counter(
            (row.page_id, bytes(row.payload), row.refers_to)
            for row in records_df.collect()
        )
        == expected
    )


def record(record_type: str, name: str, block: bytes, digest: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: {name}\r\n"
    header += f"WARC-Payload-Digest: sha1:{digest}\r\n" if digest else ""
    header += f"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_revisits_without_refers_to_are_resolved_by_digest(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    digest = hashlib.sha1(b"page").digest()
    declared_digests = {
        "base32": base64.b32encode(digest).decode(),
        "hex": digest.hex(),
        "none": "",
        "unknown": "0" * 40,
    }
    revisits = [
        record("revisit", name, http_header, value)
        for name, value in declared_digests.items()
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*revisits, record("response", "a", http_header + b"page")])
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    payloads_by_url = {row.url: row.payload for row in records_df.collect()}
    assert payloads_by_url == {
        "a": b"page",
        "base32": b"page",
        "hex": b"page",
        "none": None,
        "unknown": None,
    }


def test_deduplicates_external_archives(spark, tmp_path):
    payload = bytes(range(256)) * 4
    response = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    (source := tmp_path / "source").mkdir()
    (source / "a.warc").write_bytes(
        record("warcinfo", "info", b"x") + record("response", "a", response)
    )
    (source / "b.warc.gz").write_bytes(gzip.compress(record("response", "b", response)))
    warc.deduplicate_archives(spark, str(source), str(tmp_path / "target"))
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "target"))
    )
    assert values(records_df, "record_type", "payload") == [
        ("response", payload),
        ("revisit", payload),
    ]

    (source / "cut.warc").write_bytes(record("response", "c", response)[:-100])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_archives(spark, str(source)).collect()


def test_empty_input_writes_archives_without_records(spark, tmp_path):
    warc.write_archives(make_captures_df([]), str(tmp_path / "none"))
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "none"))
    ).isEmpty()


def test_query_returns_payload_size_and_digest_for_every_page(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(sample_dir, "pages")
    }
    expected = sorted(
        (page_id, len(html), hashlib.sha1(html).hexdigest())
        for page_id, html in payloads.items()
    )
    assert (
        values(
            archived_pages(spark, sample_dir),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
