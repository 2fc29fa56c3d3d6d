"""Compute all the counts required by the cleaning stage in a single pass."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark import settings
from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.skew import repartition_by_keys
from panelspark.study import SERIES_KEYS
from panelspark.workspace import materialize_and_measure

# Maps Arrow's generated aggregate column names to our column names.
_AGGREGATE_ALIASES = {
    "count_all": "row_count",
    "value_count": "n",
    "seq_min": "first_seq",
    "value_distinct": "seen",
}


class ReadingStats(NamedTuple):
    """Counts of valid readings, including total ``rows`` and the size of the ``longest`` series.

    ``series`` holds the ``row_count``, non-null count ``n`` and ``first_seq`` per series.
    ``variables`` holds the ``row_count`` and ``distinct_values`` per variable.
    """

    series: DataFrame
    variables: DataFrame
    longest: int
    rows: int


def collect_reading_stats(readings: DataFrame) -> ReadingStats:
    """Count readings per series and variable. Ids must be non-null, as null marks variable totals.

    Continuous variables have nearly as many distinct values as rows, so rows are pre-aggregated in
    task-sized chunks and their values are then deduplicated across as many partitions as needed.
    """
    partial_counts_df, partial_metrics = materialize_and_measure(
        _compute_partial_counts(readings), seen="coalesce(sum(array_size(seen)), 0)"
    )
    values_df = partial_counts_df.select(
        "variable", *to_aliased_columns(value="explode(seen)")
    )
    distinct_values_df = repartition_by_keys(
        values_df, values_df.columns, partial_metrics.seen
    ).distinct()
    counts_df, metrics = materialize_and_measure(
        partial_counts_df.drop("seen")
        .unionByName(distinct_values_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            *to_aliased_columns(
                row_count="sum(row_count)",
                n="sum(n)",
                first_seq="min(first_seq)",
                distinct_values="count(value)",
            )
        ),
        longest="coalesce(max(if(id IS NULL, 0, row_count)), 0)",
        total="coalesce(sum(if(id IS NULL, 0, row_count)), 0)",
    )
    return ReadingStats(
        counts_df.filter("id IS NOT NULL").drop("distinct_values"),
        counts_df.filter("id IS NULL").select(
            "variable", "row_count", "distinct_values"
        ),
        metrics.longest,
        metrics.total,
    )


def _compute_partial_counts(readings: DataFrame) -> DataFrame:
    """Aggregate each chunk into series counts, variable counts and distinct values (``seen``)."""
    projected_df = readings.select(*SERIES_KEYS, "seq", "value")
    output_fields = to_aliased_columns(
        row_count="0L", n="0L", first_seq="seq", seen="array(value)"
    )
    aggregate_func = partial(
        _aggregate_chunks, length=settings.task_rows(readings.sparkSession)
    )
    return projected_df.mapInArrow(
        aggregate_func,
        projected_df.select(*SERIES_KEYS, *output_fields).schema.toNullable(),
    )


def _aggregate_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches, length):
        series_stats = chunk.group_by(list(SERIES_KEYS), use_threads=False).aggregate(
            [([], "count_all"), ("value", "count"), ("seq", "min")]
        )
        variable_stats = chunk.group_by("variable", use_threads=False).aggregate(
            [([], "count_all"), ("value", "distinct")]
        )
        combined = pa.concat_tables(
            [series_stats, variable_stats], promote_options="default"
        )
        yield from combined.select([*SERIES_KEYS, *_AGGREGATE_ALIASES]).rename_columns(
            _AGGREGATE_ALIASES
        ).to_batches()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``length`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= length:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
