"""Read WARC files as records, and assemble the records of each capture into one row."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    sort_array,
    struct,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.llm.batches import Batches
from panelspark.llm.warc_files import (
    Fields,
    parse_fields,
    read_archive,
    parse_http_message,
)
from panelspark.operators.skew import join_lookup
from panelspark.workspace import materialize

_ARCHIVE_BYTES_PER_TASK = 2**27
_BYTES_PER_BATCH = 2**23
_HEADER_BYTES = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "first_line": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_COLUMNS = ["payload_bytes", "payload_sha1", "payload"]


def list_committed_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file committed by ``write_warc`` in a directory."""
    return spark.read.schema("path string, length long").parquet(
        f"{input_dir}/manifest"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file in a directory or glob, from any crawler."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def _record_to_row(headers: Fields, block: bytes, payloads: bool) -> dict:
    get_header = dict(headers).get
    first_line, fields, payload = None, [], block
    if get_header("content-type", "").startswith("application/http"):
        first_line, fields, payload = parse_http_message(block)
    elif get_header("content-type", "").startswith("application/warc-fields"):
        fields, payload = parse_fields(block), b""
    return {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": get_header("warc-refers-to"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
        "payload": payload if payloads else None,
    }


def read_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream the listed files in parallel and return one row per record.

    An HTTP block is split into ``first_line``, header ``fields`` and ``payload``; a WARC fields
    block populates only ``fields``. Sizes and digests are computed from the bytes read. Set
    ``payloads=False`` to omit the payload bytes and keep downstream shuffles small.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for headers, block in read_archive(path):
                rows.append(_record_to_row(headers, block, payloads))
                batch_bytes += _HEADER_BYTES + len(block)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    [(num_files, total_bytes)] = archives.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).collect()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, max(parallelism, total_bytes // _ARCHIVE_BYTES_PER_TASK))
    )
    paths = archives.select("path").repartitionByRange(num_partitions, "path")
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _collect_related_records(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Collect each capture's ``request`` and ``metadata``, following references in both directions."""
    record_struct = struct("record_id", "first_line", "fields", "payload").alias("part")
    reverse_refs = captures.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS named_by"
    )
    capture_ids = array_compact(array_append("concurrent_to", col("named_by")))

    def collect_by_type(record_type: str) -> Column:
        return sort_array(
            collect_set(when(col("record_type") == record_type, col("part")))
        )

    return (
        records.where("record_type IN ('request', 'metadata')")
        .join(reverse_refs.distinct().hint("merge"), "record_id", "left")
        .select("record_type", record_struct, explode(capture_ids).alias("owner"))
        .groupBy(col("owner").alias("record_id"))
        .agg(
            get(collect_by_type("request"), 0).alias("request"),
            collect_by_type("metadata").alias("metadata"),
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join each response, revisit or resource record with its related records from any file.

    Each capture is one nested row with the record's identifying columns, the ``response``, the
    ``request`` (the first by record id, or null if there is none) and a ``metadata`` array. For a
    revisit, ``original`` holds the payload and metadata of the referenced capture, or null if that
    capture is not in the input. Other record types and orphaned request or metadata records are
    dropped. Related records are deduplicated.
    """
    records = materialize(records)
    captures = records.where("record_type IN ('response', 'revisit', 'resource')")
    # Force a sort-merge join: Spark estimates the size from the file list and would broadcast.
    related = _collect_related_records(records, captures).hint("merge")
    assembled = captures.join(related, "record_id", "left").select(
        "record_id",
        "record_type",
        "target_uri",
        try_to_timestamp("date").alias("captured_at"),
        "refers_to",
        "request",
        struct("first_line", "fields", *_PAYLOAD_COLUMNS).alias("response"),
        coalesce("metadata", array()).alias("metadata"),
    )
    assembled = materialize(assembled)

    referenced_ids = assembled.selectExpr("refers_to AS record_id").dropna().distinct()
    original = struct(
        "target_uri", *(f"response.{name}" for name in _PAYLOAD_COLUMNS), "metadata"
    )
    originals = (
        join_lookup(assembled, referenced_ids, ["record_id"], "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(original).alias("original"))
    )
    return join_lookup(assembled, originals, ["refers_to"]).select(
        *assembled.columns, "original"
    )


def get_metadata_value(metadata: Column, name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata records, or null."""
    fields = F.filter(
        flatten(metadata["fields"]), lambda field: field["name"] == name.lower()
    )
    return get(fields, 0)["value"]
