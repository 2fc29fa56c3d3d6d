"""Join, partitioning and grouping helpers that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from panelspark import settings
from panelspark.functions.columns import as_column, to_aliased_columns, quoted
from panelspark.workspace import materialize, materialize_and_measure

# Number of hash slots used to look up a key's salt count. Caps the salt table at 16 MB.
_SALT_SLOTS = 2**19

# Blocked Bloom filter: each key sets one bit in every word of its block. Capped at 50 MB.
_FILTER_WORDS = 4
_FILTER_BLOCKS = 2**20
_KEYS_PER_BLOCK = 16


def _variable_length_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL for a value's in-memory size, excluding its fixed 8-byte slot in the row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value_sql}) + 8, 0)"
    if isinstance(data_type, StructType):
        return _row_size_sql(data_type, f"{value_sql}.")
    if isinstance(data_type, ArrayType):
        element_size_sql = _variable_length_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 16L, (bytes, item) -> bytes + 8 + {element_size_sql}), 0)"
    return "0"


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row's in-memory size in bytes."""
    sizes = (
        _variable_length_bytes_sql(prefix + quoted(field.name), field.dataType)
        for field in schema
    )
    return " + ".join(
        [f"{8 * (len(schema) + 1)}L", *(size for size in sizes if size != "0")]
    )


class LookupTable:
    """A derived table that is materialized and measured once, then joined to much larger tables.

    It is broadcast only if its measured size is within the broadcast threshold. Otherwise a shuffle
    join is used, and hot keys with too many rows for one task are salted. Detecting them takes a
    pass over the larger table unless ``load`` is given: a SQL expression over this table, whose
    keys must then be unique, for the maximum number of rows that can match each key. Identical rows
    get the same salt, so the larger table should be pre-aggregated or have a distinguishing column.

    ``metrics`` are extra SQL aggregates computed during materialization. Their results and the row
    count, ``rows``, are available in :attr:`measured`.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load: str | None = None,
        **metrics: str,
    ):
        size_sql = f"coalesce(sum({_row_size_sql(df.schema)}), 0)"
        self.table, self.measured = materialize_and_measure(
            df, bytes=size_sql, **metrics
        )
        self.keys = list(keys)
        self._load = load

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table using ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._is_small():
            return df.join(broadcast(self.table), self.keys, how)

        slot = pmod(xxhash64(*self._typed_keys()), lit(_SALT_SLOTS)).alias("_salt_slot")
        hot_slots_df = broadcast(self._salts_by_slot(df, slot))
        num_salts = expr("coalesce(_salts, 1)")
        # Derive the salt from a row hash so that task retries partition rows deterministically.
        hashable_cols = (
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        row_salt = pmod(xxhash64(*hashable_cols), num_salts)
        exploded_salt = explode(sequence(lit(0), num_salts - 1))
        salted_df, replicated_df = (
            side_df.select("*", slot)
            .join(hot_slots_df, "_salt_slot", "left")
            .withColumn("_salt", salt)
            .drop("_salt_slot", "_salts")
            for side_df, salt in ((df, row_salt), (self.table, exploded_salt))
        )
        # Force a sort-merge join, or Spark may underestimate the size and broadcast anyway.
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that match a key in this table and the unmatched rows.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
        which rules out most unmatched rows. Only the keys of the remaining candidates are shuffled,
        to find the false positives.
        """
        if self._is_small():
            return self.join(df, "left_semi"), self.join(df, "left_anti")
        candidates_df, rejected_df = self._sift(df)
        candidates_df = materialize(candidates_df)
        false_positives = LookupTable(
            self.join(candidates_df.select(self.keys).distinct(), "left_anti"),
            self.keys,
        )
        unmatched_df = false_positives.join(candidates_df, "left_semi").unionByName(
            rejected_df
        )
        return false_positives.join(candidates_df, "left_anti"), unmatched_df

    def _is_small(self) -> bool:
        return self.measured.bytes <= settings.broadcast_bytes(self.table.sparkSession)

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows that pass and fail a Bloom filter of the table's keys. Null keys fail."""
        num_blocks = min(_FILTER_BLOCKS, self.measured.rows // _KEYS_PER_BLOCK + 1)
        key_hash = xxhash64(*self._typed_keys())
        block_id = shiftrightunsigned(key_hash, 6 * _FILTER_WORDS) % num_blocks
        hash_cols = {"_hash": key_hash, "_filter_block": block_id}
        bit_masks = {
            f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(_FILTER_WORDS)
        }
        # Repartition first: a task has too few keys per block for partial aggregation to shrink the shuffle.
        bloom_filter_df = materialize(
            self.table.select(self.keys)
            .repartition(block_id)
            .withColumns(hash_cols)
            .groupBy("_filter_block")
            .agg(
                *to_aliased_columns(
                    **{word: f"bit_or({mask})" for word, mask in bit_masks.items()}
                )
            )
        )
        joined_df = df.withColumns(hash_cols).join(
            broadcast(bloom_filter_df), "_filter_block", "left"
        )
        not_null_checks = [f"{quoted(key)} IS NOT NULL" for key in self.keys]
        bit_checks = [
            f"coalesce({word} & {mask}, 0) != 0" for word, mask in bit_masks.items()
        ]
        might_contain = expr(" AND ".join([*not_null_checks, *bit_checks]))
        columns = list(map(quoted, df.columns))
        return joined_df.filter(might_contain).select(columns), joined_df.filter(
            ~might_contain
        ).select(columns)

    def _typed_keys(self) -> list[Column]:
        """Cast the join keys to this table's types so that both sides hash them identically."""
        return [
            as_column(key).cast(self.table.schema[key].dataType) for key in self.keys
        ]

    def _salts_by_slot(self, df: DataFrame, slot: Column) -> DataFrame:
        """For each slot with a hot key, compute how many ``_salts`` split it into task-sized groups."""
        if self._load is None:
            key_counts_df = df.groupBy(self.keys).count()
        else:
            key_counts_df = self.table.select(
                *self.keys, *to_aliased_columns(count=self._load)
            )
        limit = settings.group_rows(df.sparkSession)
        hot_keys_by_slot = key_counts_df.filter(f"count > {limit}").groupBy(slot)
        return materialize(
            hot_keys_by_slot.agg(
                *to_aliased_columns(_salts=f"ceil(max(count) / {limit})")
            )
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` through a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, keys).join(df, how)


def estimate_num_partitions(spark: SparkSession, expected_rows: int) -> int | None:
    """Return the partition count for ``expected_rows``, or None if they fit in a single task.

    Spark sizes shuffle partitions by compressed bytes and never increases their number. Readings
    compress so well that the rows per partition would otherwise grow with the table.
    """
    num_partitions = math.ceil(expected_rows / settings.task_rows(spark))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Hash-partition by ``keys``, using :func:`estimate_num_partitions` for the partition count."""
    num_partitions = estimate_num_partitions(df.sparkSession, expected_rows)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def group_round_robin(
    df: DataFrame, keys: Sequence[str], chunk_col: str, expected_rows: int
) -> GroupedData:
    """Group by ``keys`` and the index ``chunk_col``, assigning chunks to partitions round-robin.

    When only a few chunks fit in a task, the hash partitioning of :func:`repartition_by_keys` would
    give some tasks several times their share. The result has an extra grouping column, ``_turn``.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, expected_rows)
    start_offset = F.hash(*map(as_column, keys)).cast("long")
    df = df.withColumn(
        "_turn",
        pmod(start_offset + as_column(chunk_col), lit(num_partitions or 1)).cast("int"),
    )
    partitioned_df = (
        df.repartitionById(num_partitions, "_turn") if num_partitions else df
    )
    return partitioned_df.groupBy("_turn", *keys, chunk_col)


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    [(max_group_size,)] = (
        df.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").collect()
    )
    return max_group_size


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_group_size: int | None = None,
    group_sizes_df: DataFrame | None = None,
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and oversized groups (None if absent).

    ``limit`` defaults to the group size that fits in one task. The counting pass is skipped if the
    caller provides either a known upper bound ``max_group_size`` that is within the limit, or
    ``group_sizes_df`` with the ``row_count`` of each group.
    """
    limit = limit or settings.group_rows(df.sparkSession)
    if max_group_size is not None and max_group_size <= limit:
        return df, None
    if group_sizes_df is None:
        group_sizes_df = df.groupBy(*keys).agg(
            *to_aliased_columns(row_count="count(*)")
        )
    elif group_sizes_df.filter(f"row_count <= {limit}").isEmpty():
        return df.limit(0), df
    return _split_oversized_groups(df, keys, group_sizes_df, limit)


def split_and_count(
    df: DataFrame,
    keys: Sequence[str],
    max_group_size: int | None = None,
    expected_rows: int = 0,
) -> tuple[DataFrame, int, DataFrame | None, int]:
    """Split like :func:`split_by_group_size`, returning each side followed by its row count.

    If ``max_group_size`` lets the counting pass be skipped, ``expected_rows`` is used as the count.
    """
    limit = settings.group_rows(df.sparkSession)
    if max_group_size is not None and max_group_size <= limit:
        return df, expected_rows, None, 0
    group_sizes_df, row_counts = materialize_and_measure(
        df.groupBy(*keys).agg(*to_aliased_columns(row_count="count(*)")),
        short=f"coalesce(sum(if(row_count > {limit}, 0, row_count)), 0)",
        long=f"coalesce(sum(if(row_count > {limit}, row_count, 0)), 0)",
    )
    small_df, large_df = (
        _split_oversized_groups(df, keys, group_sizes_df, limit)
        if row_counts.long
        else (df, None)
    )
    return small_df, row_counts.short, large_df, row_counts.long


def _split_oversized_groups(
    df: DataFrame, keys: Sequence[str], group_sizes_df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    oversized_keys_df = group_sizes_df.select(*keys, "row_count").filter(
        f"row_count > {limit}"
    )
    oversized_lookup = LookupTable(oversized_keys_df, keys, "row_count")
    if oversized_lookup.measured.rows == 0:
        return df, None
    columns = list(map(quoted, df.columns))
    small_df = oversized_lookup.join(df, "left_anti")
    large_df = oversized_lookup.join(df, "left_semi")
    return small_df.select(columns), large_df.select(columns)
