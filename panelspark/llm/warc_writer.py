"""Write web pages as WARC transactions, deduplicating identical payloads.

Pages are not truncated. Columns other than ``page_id``, ``url`` and ``html`` are ignored, and an
empty input produces an empty manifest.
"""

import string
import uuid
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    length,
    lit,
    regexp_extract,
    struct,
)

from panelspark.llm.batches import Batches, map_batches, split_batches_by_bytes
from panelspark.llm.warc_files import (
    create_archive,
    format_fields,
    format_warc_digest,
    packed_record,
)
from panelspark.operators.skew import LookupTable
from panelspark.sources.files import exists, qualify_path

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _make_record_id(
    record_type: str, page_id: int | None, uri: str, sha1: str, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {sha1} {record_type}').urn}>"


def _serialize_page_records(page: dict, date: str) -> bytes:
    """Serialize a page's request, response (or revisit) and metadata records."""
    uri, sha1 = _encode_uri(page["url"]), page["sha1"]
    request_id, response_id, metadata_id = (
        _make_record_id(record_type, page["page_id"], uri, sha1, date)
        for record_type in ("request", "response", "metadata")
    )

    def build_headers(
        record_type: str, record_id: str, concurrent_to: str | None, content_type: str
    ) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": concurrent_to,
            "Content-Type": content_type,
        }

    request = build_headers(
        "request", request_id, None, "application/http;msgtype=request"
    )
    host = quote(page["host"], safe=string.punctuation)
    request_block = (
        f"GET {uri.partition('#')[0]} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )

    response = build_headers(
        "response", response_id, request_id, "application/http;msgtype=response"
    )
    response["WARC-Payload-Digest"] = format_warc_digest(bytes.fromhex(sha1))
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response_block = b"HTTP/1.1 200 OK\r\n%b\r\n" % format_fields(http_headers.items())
    if page["is_revisit"]:
        original_uri = _encode_uri(page["original_url"])
        response |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                "response", page["original_id"], original_uri, sha1, date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
        }
    else:
        response_block += page["payload"]

    metadata = build_headers(
        "metadata", metadata_id, response_id, "application/warc-fields"
    )
    metadata_block = format_fields([("page-id", page["page_id"])])
    return b"".join(
        map(
            packed_record,
            (request, response, metadata),
            (request_block, response_block, metadata_block),
        )
    )


def _flag_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    host = regexp_extract(coalesce("url", lit("")), "://([^/?#]*)", 1)
    df = pages.select("page_id", "url", host.alias("host"), payload.alias("payload"))
    df = df.withColumn("sha1", F.sha1("payload"))
    originals = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(count("*").alias("copies"), F.max(struct("page_id", "url")).alias("last"))
        .filter("copies > 1")
        .selectExpr(
            "sha1", "copies", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    is_revisit = expr("copies IS NOT NULL AND NOT page_id <=> original_id")
    return (
        LookupTable(originals, ["sha1"], "copies")
        .join(df)
        .withColumn("is_revisit", is_revisit)
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> None:
    """Write a request, a response and a metadata record for each row to a new directory.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` stores the payload,
    and the others become revisit records that refer to it. Rows tied for the largest id are all
    written as responses; null ids sort lowest. Duplicate rows produce duplicate records with the
    same record ids. A null or empty URL becomes ``about:blank``, and characters that are invalid in
    a header are percent-encoded. Records are timestamped with ``captured_at``, which defaults to now.

    Tasks stream their rows into ``.warc.gz`` files of about ``archive_bytes``, using new file names
    for each attempt. Spark commits a ``manifest`` table listing only the files from successful
    attempts, so files left by a lost executor are never read.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    if exists(pages.sparkSession, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} holds archives already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches_by_bytes(batches, "payload")
        )
        for first_row in rows:
            path = f"{output_dir}/archives/{uuid.uuid4().hex}.warc.gz"
            bytes_written = 0
            with create_archive(path) as archive:
                for page in chain([first_row], rows):
                    bytes_written += archive.write(_serialize_page_records(page, date))
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path], "length": [bytes_written]})

    manifest = map_batches(
        _flag_revisits(pages, min_revisit_bytes),
        write_partition,
        "path string, length long",
    )
    manifest.write.parquet(f"{output_dir}/manifest")
