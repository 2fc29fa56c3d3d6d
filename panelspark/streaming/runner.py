"""Helpers for reading Parquet file streams and running streaming queries."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelspark.sources import files
from panelspark.sources.stages import compute_fingerprint, write_once
from panelspark.sources.tables import (
    SCHEMAS,
    read_table,
    table_path,
    nullify_non_finite_values,
    write_parquet,
)

_FILES_PER_BATCH = 4
# By default Spark skips files over a week older than the newest, which can miss moved or restored files.
_MAX_FILE_AGE = "36500d"

# State is never evicted, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return nullify_non_finite_values(reader.schema(SCHEMAS[table_name]).parquet(folder))


def _record_source_files(source_files_df: DataFrame, folder: str) -> None:
    """Record the files a job is about to read, raising if a previously recorded file has changed."""
    spark = source_files_df.sparkSession
    file_log_path = f"{folder}/source_files"
    if files.exists(spark, file_log_path):
        recorded_df = spark.read.schema(source_files_df.schema).parquet(file_log_path)
        if changed_file := recorded_df.subtract(source_files_df).first():
            raise ValueError(
                f"{changed_file.path} has changed since {folder} read it; use a new folder"
            )
        source_files_df = source_files_df.subtract(recorded_df)
    source_files_df.write.parquet(file_log_path, mode="append")


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    max_batches: int = 3,
) -> DataFrame:
    """Stream a stored table in up to ``max_batches`` micro-batches to backfill the job in ``folder``.

    A table stored as a directory is streamed in place, and a rerun picks up its new files. A
    single-file table is split into several files once. A stream cannot retract rows, so a rerun
    fails if a previously read file has been modified or deleted.
    """
    path, table_df = table_path(data_dir, table_name), read_table(
        spark, data_dir, table_name
    )
    source_files_df = files.list_data_files(spark, path)
    _record_source_files(source_files_df, folder)
    if files.is_file(spark, path):
        path = f"{folder}/deliveries"

        def split_into_files() -> None:
            rows_per_file = max(
                1, math.ceil(table_df.count() / (max_batches * _FILES_PER_BATCH))
            )
            write_parquet(table_df, path, maxRecordsPerFile=rows_per_file)

        write_once(spark, path, compute_fingerprint(source_files_df), split_into_files)
    file_count = len(spark.read.schema(table_df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, table_name, max(1, math.ceil(file_count / max_batches))
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None = None,
) -> None:
    """Process available data and stop, or keep running at a ``trigger_interval`` like ``1 minute``."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    # State store partitions are never coalesced at runtime, so default to one per core.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _with_default_conf(spark, {**_ROCKSDB_STATE_CONF, **shuffle_conf}):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
