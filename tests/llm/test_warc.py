"""Test WARC write/read round trips and capture assembly from other crawlers' files."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce, col

from panelspark.llm.warc_reader import (
    assemble_captures,
    list_archives,
    get_metadata_value,
    read_records,
    list_committed_archives,
)
from panelspark.llm.warc_writer import write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, to_row_multiset, pages

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
URL = "https://made-up.test/a?b#c"


def build_warc_record(
    record_type: str, record_id: str, block: str, *headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_round_trip(spark, limits, tmp_path, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes)
    responses = [(9, URL, LARGE), (9, URL, LARGE), (3, URL, SMALL), (4, "", SMALL)]
    responses += [
        (5, "http://é.test/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n" * 10**5)
    ]
    responses += [(n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS, 20)]
    revisits = [(1, URL, LARGE), (1, URL, LARGE), (2, None, LARGE), (None, URL, LARGE)]
    write_warc(pages(spark, responses + revisits), str(tmp_path), archive_bytes=3000)
    (tmp_path / "archives/left-by-a-lost-task.warc.gz").write_bytes(b"half a file")

    captures = assemble_captures(
        read_records(list_committed_archives(spark, str(tmp_path)))
    )
    actual = captures.select(
        get_metadata_value(col("metadata"), "page-id").cast("long").alias("page_id"),
        coalesce("original.payload", "response.payload").alias("payload"),
        coalesce("original.payload_sha1", "response.payload_sha1").alias("sha1"),
        "record_type",
        get_metadata_value(col("original.metadata"), "page-id").alias("refers_to"),
        col("request.first_line").startswith("GET ").alias("asked"),
    )

    def build_expected_row(
        page_id: int, html: str | None, record_type: str, refers_to: str | None
    ) -> tuple:
        payload = (html or "").encode()
        return (
            page_id,
            payload,
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
            True,
        )

    assert to_row_multiset(actual) == Counter(
        [
            build_expected_row(page_id, html, "response", None)
            for page_id, _, html in responses
        ]
        + [
            build_expected_row(page_id, html, "revisit", "9")
            for page_id, _, html in revisits
        ]
    )
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) > 4


def test_writes_one_gzip_member_per_record_and_rejects_overwrite(spark, tmp_path):
    output_dir = tmp_path / "crawl #1, 100%"
    write_warc(pages(spark, [(1, URL, "<p>")]), str(output_dir))
    [archive] = output_dir.glob("archives/*")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"request", b"response", b"metadata")
    ]
    assert members[1].endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(output_dir))


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    http_header = "Content-Type: application/http"
    fields_header = "Content-Type: application/warc-fields"
    concurrent_to = "WARC-Concurrent-To: <{}>".format
    first_file = build_warc_record("warcinfo", "info", "software: none", fields_header)
    first_file += build_warc_record(
        "response", "a", "HTTP/1.1 200 OK\r\nX: one\r\n two\r\n\r\nbody", http_header
    )
    first_file += build_warc_record(
        "request", "ask-b", "GET /b HTTP/1.1\r\n\r\n", http_header
    )
    first_file += build_warc_record(
        "metadata", "orphan", "k: lost", fields_header, concurrent_to("elsewhere")
    )
    second_file = build_warc_record(
        "request", "ask-a", "GET /a HTTP/1.1\r\n\r\n", http_header, concurrent_to("a")
    )
    second_file += build_warc_record(
        "revisit", "b", "", concurrent_to("ask-b"), "WARC-Refers-To: <a>"
    )
    second_file += build_warc_record("revisit", "c", "", "WARC-Refers-To: <elsewhere>")
    second_file += build_warc_record(
        "metadata",
        "both",
        "k: shared",
        fields_header,
        concurrent_to("a"),
        concurrent_to("b"),
    )
    second_file += build_warc_record(
        "metadata", "more", "k: own", fields_header, concurrent_to("a")
    )
    (tmp_path / "1.warc").write_bytes(first_file)
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(second_file))

    captures = assemble_captures(read_records(list_archives(spark, str(tmp_path))))
    a, b, c = captures.orderBy("record_id").collect()
    assert (a.request.first_line, b.request.first_line) == (
        "GET /a HTTP/1.1",
        "GET /b HTTP/1.1",
    )
    assert [len(capture.metadata) for capture in (a, b, c)] == [2, 1, 0]
    assert a.response.fields == [("x", "one two")]
    assert a.response.payload == b.original.payload == b"body"
    assert (a.original, c.original, c.request) == (None, None, None)


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    # This record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("response", "a", "a long block")[:-9]
    )
    with pytest.raises(PythonException, match="cut.warc cannot be read"):
        read_records(list_archives(spark, str(tmp_path))).collect()


def test_empty_crawl(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path))
    assert (
        assemble_captures(
            read_records(list_committed_archives(spark, str(tmp_path)))
        ).count()
        == 0
    )
