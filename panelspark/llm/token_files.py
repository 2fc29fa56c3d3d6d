"""Store token ids as ORC files in document order, for full scans or lookups by training jobs.

The output directory contains ``tokens``, ORC shards with one row per document, and ``shards``, a
small table of each shard's offset in the global token stream. ORC run-length encodes and bit-packs
the ids. Stripes are read in parallel, and a filter on ``doc_id`` prunes files, stripes and row
groups using their statistics and Bloom filters.

Texts are not truncated and rows are not deduplicated. Other columns are ignored, and an empty input
reads back as an empty DataFrame.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from panelspark.llm.batches import Batches, map_batches, split_batches_by_bytes
from panelspark.llm.encoder import broadcast_encoder
from panelspark.llm.expressions import sanitized_text
from panelspark.operators.ordering import with_running_total
from panelspark.operators.skew import join_lookup

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    eos_token_id: int,
    stripe_bytes: int = 2**24,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each row, append ``eos_token_id``, and write to a new directory in ``doc_id`` order.

    A null or empty text produces only the EOS token. Null ids sort last, and ties are broken by a
    hash of the text. Special tokens that appear in a text are encoded as their special ids, which
    is the tokenizer's default. There is one shard per shuffle partition. ``shards`` is written
    last, so partially written output cannot be read.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, special_as_text=False)

    def encode(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in split_batches_by_bytes(batches, limit=2**23):
            ids = encoder.get().encode(batch["text"])
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids_with_eos),
                }
            )
            tokens_written += len(ids_with_eos)

    # Sort before tokenizing: texts are smaller than ids, and range sampling would tokenize twice.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text(), spark_partition_id().alias("shard"))
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(sorted_docs, encode, _TOKENS_SCHEMA).write.options(**orc_options).orc(
        f"{output_dir}/tokens"
    )

    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{output_dir}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("size"), lit(0).alias("stream")
    )
    shard_ends = with_running_total(
        shard_sizes, ["stream"], ["shard"], "size", "shard_end"
    )
    shard_ends.selectExpr("shard", "shard_end - size AS shard_start").write.parquet(
        f"{output_dir}/shards"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{input_dir}/tokens")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{input_dir}/shards")
    return join_lookup(tokens, shards, ["shard"]).selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )
