"""Incrementally maintained daily aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.operators.rollups import daily_rollup
from panelspark.sources.versioned_table import VersionedTable
from panelspark.streaming.runner import run_stream
from panelspark.study import SERIES_KEYS


def maintain_daily_table(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``<folder>/table`` and return the resulting table.

    Rows are keyed by ``keys`` and ``date_column``. Each micro-batch writes only the groups it
    changed and contains their complete totals, so the upsert is idempotent.
    """
    spark = aggregate_df.sparkSession
    table = VersionedTable(
        spark, f"{folder}/table", aggregate_df.schema, [*keys, date_column]
    )
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(spark, writer, folder, every)
    return table.read()


def keep_daily_rollup(
    observations: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the daily count, mean and total per participant and variable, including late data."""
    return maintain_daily_table(
        daily_rollup(observations, SERIES_KEYS), SERIES_KEYS, "obs_date", folder, every
    )
