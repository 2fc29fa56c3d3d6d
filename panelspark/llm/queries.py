"""Queries that run the corpus operators on a directory of tables, given ``(spark, data_dir)``.

Where an operator's output is large, the query returns counts and digests instead.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from panelspark.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    lm_scoring,
    quality,
    secret_scan,
    token_counts,
    token_files,
    url_filter,
    warc_reader,
    warc_writer,
)
from panelspark.llm.batches import Batches, map_batches
from panelspark.llm.lattice import PieceModel
from panelspark.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    WORD_BPE_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from panelspark.llm.url_filter import UrlRule
from panelspark.workspace import new_scratch_path

EOS_TOKEN_ID = 2
# Explicit allow and block rules by domain and path prefix.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated per language on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = quality.calibrate_cutoffs(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(docs, cutoffs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out 10% of ids and all null ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = expr("coalesce(crc32(binary(string(doc_id))) % 10 = 0, true)")
    word_counts = lm_scoring.count_words(docs.filter(~held_out))
    model = lm_scoring.adapt_model(
        PieceModel.from_file(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)), word_counts
    )
    scores = lm_scoring.score_documents(docs, model, word_counts)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded length's document count, quantile and tokens retained at that limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    histogram = token_counts.compute_length_histogram(
        docs, get_tokenizer_path(BYTE_BPE_FILE)
    )
    return token_counts.compute_length_profile(histogram)


def _replace_ids_with_checksum(batches: Batches) -> Batches:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ORC token files, read them back and return each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_path, get_tokenizer_path(WORD_BPE_FILE), EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, output_path).transform(
        map_batches,
        _replace_ids_with_checksum,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, or by reputation propagated from rule-matched hosts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    seeds = url_filter.build_seeds_from_rules(pages, URL_RULES)
    reputation = url_filter.compute_host_reputation(
        url_filter.extract_host_links(pages), seeds
    )
    return url_filter.classify_urls(pages, URL_RULES, reputation)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted_spans, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_listed(_filter_spans_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC, read them back and return their record types and full payload digests."""
    output_path = output_dir or new_scratch_path(spark, "warc")
    warc_writer.write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    records = warc_reader.read_records(
        warc_reader.list_committed_archives(spark, output_path), payloads=False
    )

    def get_page_id(metadata_col: str) -> Column:
        return warc_reader.get_metadata_value(col(metadata_col), "page-id").cast("long")

    return warc_reader.assemble_captures(records).select(
        get_page_id("metadata").alias("page_id"),
        coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_sha1", "response.payload_sha1").alias(
            "payload_digest"
        ),
        "record_type",
        get_page_id("original.metadata").alias("refers_to"),
    )
