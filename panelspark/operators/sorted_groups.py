"""Apply a NumPy function to batches of many small groups.

``applyInArrow`` has a few milliseconds of overhead per group, which dominates for short series.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelspark.operators.skew import repartition_by_keys


def extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in ``extra_fields_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    expected_rows: int = 0,
) -> DataFrame:
    """Repartition by ``keys``, sort, and call ``func(table, offsets)`` on batches of whole groups.

    Group ``i`` of a batch is ``table[offsets[i]:offsets[i + 1]]``. Keys must not be null, and the
    caller must ensure that every group fits in one task. The partition count is derived from
    ``expected_rows``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches, keys):
            offsets = np.concatenate(
                [[0], _find_group_boundaries(table, keys), [len(table)]]
            )
            yield from func(table, offsets).to_batches()

    return (
        repartition_by_keys(df, keys, expected_rows)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Split sorted batches at their last group boundary so that no group spans two tables."""
    buffer = []
    for batch in batches:
        previous_row = [buffer[-1][-1:]] if buffer else []
        boundaries = _find_group_boundaries(
            pa.Table.from_batches([*previous_row, batch]), keys
        )
        if len(boundaries):
            split_index = boundaries[-1] - len(previous_row)
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = [batch[split_index:]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_group_boundaries(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose keys differ from the previous row's."""
    key_changed = [
        pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
    ]
    return np.flatnonzero(np.any(key_changed, axis=0)) + 1
