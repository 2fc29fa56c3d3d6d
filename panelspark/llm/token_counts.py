"""Exact token totals, quantiles and truncation losses computed from a document length histogram.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram stays small and
all downstream statistics can be computed without rescanning the texts.

Texts are not truncated and duplicate rows are counted. Columns other than ``text`` are ignored. An
empty input produces an empty histogram, and every statistic derived from it is empty too.
"""

from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    zeroifnull,
)

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.batches import Batches, map_batches, split_batches_by_bytes
from panelspark.llm.encoder import broadcast_encoder
from panelspark.llm.expressions import sanitized_text
from panelspark.operators.skew import join_lookup
from panelspark.workspace import materialize_and_measure

_LENGTH_BUCKET_WIDTH = 4096


def compute_length_histogram(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Count the rows (``n_docs``) per token length (``n_tokens``). Null texts have length 0."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            lengths = pc.list_value_length(encoder.get().encode(batch["text"]))
            yield pa.record_batch({"n_tokens": lengths.cast(pa.int64())})

    lengths = docs.select(sanitized_text()).transform(
        map_batches, count_tokens, "n_tokens long"
    )
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram, and truncation statistics for each length as a limit.

    ``docs_longer`` and ``tokens_longer`` are totals over all longer documents, and ``next_length``
    is their minimum length. ``quantile`` is the fraction of documents that fit, and
    ``truncated_tokens`` is the token count after truncating every document to this length.

    Running totals are computed within length buckets, and then across one row per bucket.
    """
    bucketed, totals = materialize_and_measure(
        histogram.withColumn("band", expr(f"n_tokens div {_LENGTH_BUCKET_WIDTH}")),
        docs="coalesce(sum(n_docs), 0)",
        tokens="coalesce(sum(n_docs * n_tokens), 0)",
    )
    doc_count = F.sum("n_docs")
    token_count = F.sum(col("n_docs") * col("n_tokens"))
    min_length = F.min("n_tokens")
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    across_buckets = preceding_rows.orderBy(desc("band"))
    within_bucket = preceding_rows.partitionBy("band").orderBy(desc("n_tokens"))
    bucket_offsets = bucketed.groupBy("band").agg(
        zeroifnull(F.sum(doc_count).over(across_buckets)).alias("docs_above"),
        zeroifnull(F.sum(token_count).over(across_buckets)).alias("tokens_above"),
        F.min(min_length).over(across_buckets).alias("length_above"),
    )
    suffix_sums = join_lookup(bucketed, bucket_offsets, ["band"]).select(
        "n_tokens",
        "n_docs",
        (zeroifnull(doc_count.over(within_bucket)) + col("docs_above")).alias(
            "docs_longer"
        ),
        (zeroifnull(token_count.over(within_bucket)) + col("tokens_above")).alias(
            "tokens_longer"
        ),
        coalesce(min_length.over(within_bucket), "length_above").alias("next_length"),
        *to_aliased_columns(
            total_docs=f"{totals.docs}L", total_tokens=f"{totals.tokens}L"
        ),
    )
    return suffix_sums.select(
        "*",
        *to_aliased_columns(
            quantile="try_divide(total_docs - docs_longer, total_docs)",
            truncated_tokens="total_tokens - tokens_longer + n_tokens * docs_longer",
        ),
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank quantile ``n_tokens`` for each probability (``share``) in [0, 1]."""
    exact_probs = array(
        *(lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    cumulative_docs = col("total_docs") - col("docs_longer")
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    return (
        profile.withColumn("share", explode(exact_probs))
        .filter(rank.between(cumulative_docs - col("n_docs") + 1, cumulative_docs))
        .select(col("share").cast("double"), "n_tokens")
    )


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the remaining tokens for each ``context_limit``.

    The counts are ``docs_cut`` and ``truncated_tokens``. A limit need not match any document length.
    """
    below_min = "context_limit < n_tokens AND docs_longer + n_docs = total_docs"
    in_range = (
        "context_limit >= n_tokens AND coalesce(context_limit < next_length, true)"
    )
    return (
        profile.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .filter(f"{below_min} OR {in_range}")
        .withColumn("docs_cut", expr(f"if({below_min}, total_docs, docs_longer)"))
        .select(
            "context_limit",
            "docs_cut",
            *to_aliased_columns(
                truncated_tokens="truncated_tokens + (context_limit - n_tokens) * docs_cut"
            ),
        )
    )
