"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is written to Parquet and read back by the next stage, so losing an executor only
requires rerunning one task.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py data/ out/

Every stage treats null text as empty, never truncates text, evaluates each row on its own text even
if its id is null or duplicated, and returns empty output for empty input. All stages except the
last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from panelspark.llm.byte_bpe import encode_documents
from panelspark.llm.decontamination import drop_contaminated, find_benchmark_matches
from panelspark.llm.jaccard_join import drop_near_duplicates
from panelspark.llm.quality import calibrate_cutoffs, drop_low_quality_documents
from panelspark.llm.secret_scan import mask_secrets
from panelspark.llm.tables import BYTE_BPE_FILE, read_corpus_table, get_tokenizer_path
from panelspark.session import build_session
from panelspark.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated on the labelled subset.

    Null, empty and short texts are dropped. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality_documents(
        docs, calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows collapse to one. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document and recompute ``n_chars``. Null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE ``ids`` and ``n_tokens`` (0 for null text)."""
    tokens = encode_documents(docs, get_tokenizer_path(BYTE_BPE_FILE))
    return tokens.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the token ids of the remaining documents.

    Each stage writes to a subdirectory of ``output_dir`` named after it. ``output_dir`` must be new
    and defaults to a directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{base_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the final document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("folder", help="a new folder for the stages")
    args = parser.parse_args()
    tokens = run(build_session(), args.source, args.folder)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
