"""Exact set similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and the matrix records which groups
contain each token. A set's overlap with a group's token union is an upper bound on its overlap with
any member, so a set is compared with the members only if that bound reaches the threshold. The
grouping affects performance, never the result. Groups in the same clique (see
:mod:`~panelspark.llm.cliques`) share one matrix column and are never compared with each other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.batches import Batches, map_batches
from panelspark.llm.cliques import summarise_clique_links, assign_cliques
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.workspace import materialize

_TOKENS_PER_GROUP = 2**17
# Each member counts as at least this many tokens, which caps a group at about 512 members.
_LEAST_WEIGHT = 256
_CELLS_PER_PRODUCT = 2**21
# A group that appears in more pairs than this is replicated across several tasks.
_PAIRS_PER_COPY = 64
_SIDES = ("query", "target")

_GROUP = pa.schema(
    {
        "clique": pa.int64(),
        "union": pa.list_(pa.int64()),
        "probes": pa.list_(pa.int64()),
        "set_ids": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "n_cells": pa.list_(pa.int64()),
        "cells": pa.binary(),
    }
)
_LINK = pa.schema({"node": pa.binary(), "other": pa.binary(), "n_links": pa.int64()})


class _Group(NamedTuple):
    """A group of sets, each stored as a slice of ``cells``: indices into the sorted ``union``."""

    union: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    n_cells: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, record: pa.StructScalar) -> "_Group":
        arrays = (
            record[name].values.to_numpy(zero_copy_only=False)
            for name in cls._fields[:-1]
        )
        return cls(*arrays, np.frombuffer(record["cells"].as_buffer(), np.int32))

    def holdings(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse (member row, token column) coordinates for tokens ``union[indices]``."""
        column_map = np.full(len(self.union), -1)
        column_map[indices] = np.arange(len(indices))
        rows = np.repeat(np.arange(len(self.sizes)), self.n_cells)
        columns = column_map[self.cells]
        return rows[columns >= 0], columns[columns >= 0]


def _serialize_groups(batches: Batches) -> Batches:
    def serialize(clique: int | None, members: pa.StructArray) -> dict:
        tokens = members.field("tokens")
        union, cells = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        return {
            "clique": clique,
            "union": union,
            "probes": members.field("probes").flatten().unique().to_numpy(),
            "set_ids": members.field("set_id").to_pylist(),
            "sizes": members.field("size").to_numpy(),
            "copies": members.field("copies").to_numpy(),
            "n_cells": tokens.value_lengths().to_numpy().astype(np.int64),
            "cells": cells.astype(np.int32).tobytes(),
        }

    for batch in batches:
        rows = map(
            serialize,
            batch["clique"].to_pylist(),
            (row.values for row in batch["members"]),
        )
        yield pa.RecordBatch.from_pylist(list(rows), _GROUP)


def _build_groups(sets: DataFrame) -> DataFrame:
    """Return one row per ``group``, with its matrix ``column``.

    Each clique, and each family's remaining sets, is hash-partitioned into as many groups as needed.
    """
    pooled = sets.withColumn("pool", struct("clique", coalesce("clique", "family")))
    weight = f"sum(greatest(size(tokens), {_LEAST_WEIGHT}))"
    group_counts = pooled.groupBy("pool").agg(
        *to_aliased_columns(parts=f"ceil({weight} / {_TOKENS_PER_GROUP})")
    )
    member = struct("set_id", "size", "copies", "tokens", "probes")
    return (
        join_lookup(pooled, group_counts.where("parts > 1"), ["pool"])
        .groupBy("pool", expr("pmod(xxhash64(set_id), coalesce(parts, 1))"))
        .agg(collect_list(member).alias("members"))
        .select("pool.clique", "members")
        .transform(map_batches, _serialize_groups, from_arrow_schema(_GROUP))
        .withColumn("group", array_min("set_ids"))
        .withColumn("column", coalesce(unhex(F.hex("clique")), "group"))
    )


def _entries(groups: DataFrame, tokens: str) -> DataFrame:
    """Return one row per matrix column and ``token``, with ``low`` and ``high`` set size bounds."""
    size_bounds = to_aliased_columns(low="array_min(sizes)", high="array_max(sizes)")
    entries = groups.select("*", *size_bounds).withColumn("token", explode(tokens))
    merged = (
        entries.where("clique IS NOT NULL")
        .groupBy("column", "token")
        .agg(*to_aliased_columns(low="min(low)", high="max(high)"))
    )
    return entries.where("clique IS NULL").select(merged.columns).union(merged)


def _candidate_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pair each column with later ones containing one of its probes, and non-cliques with self."""
    probes = _entries(groups, "probes")
    matrix = _entries(groups, "union")
    return (
        probes.alias("query")
        .join(matrix.alias("target"), "token")
        .where(f"100 * query.high >= {percent} * target.low")
        .where(f"100 * target.high >= {percent} * query.low")
        .where("query.column < target.column")
        .selectExpr("query.column AS query_column", "target.column AS target_column")
        .distinct()
        .union(
            groups.where("clique IS NULL AND size(sizes) > 1").select(
                "column", "column"
            )
        )
    )


def _join_group_pairs(groups: DataFrame, column_pairs: DataFrame) -> DataFrame:
    """Return the ``query`` and ``target`` group contents for each candidate pair.

    Pairs are expanded to group ids first, so that large rows are never shuffled by matrix column, a
    skewed key that a whole clique shares. Each side then joins to one salted replica of its group.
    """
    pairs = column_pairs
    column_lookup = LookupTable(groups.select("column", "group"), ["column"])
    for side in _SIDES:
        pairs = column_lookup.join(
            pairs.withColumnRenamed(f"{side}_column", "column"), "inner"
        )
        pairs = pairs.drop("column").withColumnRenamed("group", f"{side}_group")
    pairs = materialize(pairs)

    pair_counts = (
        pairs.select(explode(array(*pairs.columns)).alias("group"))
        .groupBy("group")
        .count()
    )
    count_lookup = LookupTable(pair_counts, ["group"], "count")
    n_replicas = ceil(col("count") / _PAIRS_PER_COPY)
    salt = pmod(xxhash64(*pairs.columns), n_replicas)
    for side in _SIDES:
        pairs = count_lookup.join(
            pairs.withColumn("group", col(f"{side}_group")), "inner"
        )
        pairs = pairs.withColumn(f"{side}_copy", salt).drop("group", "count")

    replicas = count_lookup.join(
        groups.select("group", struct(*_Group._fields).alias("all")), "inner"
    )
    replicas = replicas.select(
        "group", explode(sequence(lit(0), n_replicas - 1)), "all"
    )
    for side in _SIDES:
        join_keys = [f"{side}_group", f"{side}_copy"]
        # Force a sort-merge join: broadcasting the pairs would put all of a group's in one task.
        pairs = pairs.join(replicas.toDF(*join_keys, side).hint("merge"), join_keys)
    return pairs.select(*_SIDES)


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, span: range
) -> np.ndarray:
    in_span = (columns >= span.start) & (columns < span.stop)
    matrix = np.zeros((n_rows, len(span)), np.float32)
    matrix[rows[in_span], columns[in_span] - span.start] = 1
    return matrix


def _compute_link_matrix(query: _Group, target: _Group, percent: int) -> np.ndarray:
    """Return a Boolean matrix of the query and target member pairs that meet the threshold."""
    common_tokens, query_indices, target_indices = np.intersect1d(
        query.union, target.union, assume_unique=True, return_indices=True
    )
    query_coords = query.holdings(query_indices)
    overlap_bounds = np.bincount(query_coords[0], minlength=len(query.sizes))
    candidates = np.flatnonzero(100 * overlap_bounds >= percent * query.sizes)
    link_matrix = np.zeros((len(query.sizes), len(target.sizes)), bool)
    if len(candidates) == 0:
        return link_matrix

    target_coords = target.holdings(target_indices)
    overlaps = np.zeros((len(candidates), len(target.sizes)), np.int64)
    block_width = -(-_CELLS_PER_PRODUCT // max(link_matrix.shape))
    for start in range(0, len(common_tokens), block_width):
        span = range(start, min(start + block_width, len(common_tokens)))
        query_block = _build_incidence_matrix(*query_coords, len(query.sizes), span)[
            candidates
        ]
        target_block = _build_incidence_matrix(*target_coords, len(target.sizes), span)
        overlaps += (query_block @ target_block.T).astype(np.int64)
    union_sizes = query.sizes[candidates, None] + target.sizes - overlaps
    link_matrix[candidates] = 100 * overlaps >= percent * union_sizes
    return link_matrix


def _find_component_roots(link_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the smallest row index in its connected component."""
    sentinel = len(link_matrix)
    row_roots = np.arange(len(link_matrix))
    while True:
        column_roots = np.where(link_matrix, row_roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            row_roots, np.where(link_matrix, column_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_roots, row_roots):
            return row_roots, column_roots
        row_roots = new_roots[new_roots]


def _summarise_links(query: _Group, target: _Group, percent: int) -> Iterator[dict]:
    link_matrix = _compute_link_matrix(query, target, percent)
    if query.set_ids[0] == target.set_ids[0]:
        # In a self-comparison, the diagonal connects each set's row to its own column.
        np.fill_diagonal(link_matrix, True)
        sides = [
            (
                query,
                _find_component_roots(link_matrix)[0],
                link_matrix @ target.copies - query.copies,
            )
        ]
    else:
        query_roots, target_roots = _find_component_roots(link_matrix)
        sides = [
            (query, query_roots, link_matrix @ target.copies),
            (target, target_roots, query.copies @ link_matrix),
        ]
    for group, roots, n_links in sides:
        for i in np.flatnonzero(n_links > 0):
            root_id = query.set_ids[roots[i]]
            yield {"node": group.set_ids[i], "other": root_id, "n_links": n_links[i]}


def link_similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Link sets whose Jaccard similarity is at least ``percent`` / 100.

    ``sets`` is a materialized table with a unique binary ``set_id``, the set's ``size``, the number
    of ``copies`` it represents, its ``tokens`` (those unique to the set may be omitted), ``probes``
    (any similar set must contain at least one), and a ``family`` blocking key that similar sets
    tend to share.

    Individual pairs are never emitted. Each group pair yields at most one row per member: the
    ``node``, an ``other`` set in its component, and its ``n_links`` to copies in the opposite group.
    These rows preserve the connected components, and their ``n_links`` sum to each set's degree.
    """

    def compare_groups(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(map(_Group.of, batch["query"]), map(_Group.of, batch["target"]))
            rows = [row for pair in pairs for row in _summarise_links(*pair, percent)]
            yield pa.RecordBatch.from_pylist(rows, _LINK)

    groups = materialize(_build_groups(assign_cliques(sets, percent)))
    pairs = _join_group_pairs(groups, _candidate_pairs(groups, percent))
    links = map_batches(pairs, compare_groups, from_arrow_schema(_LINK))
    clique_members = groups.where("clique IS NOT NULL").selectExpr(
        "clique", "inline(arrays_zip(set_ids, copies)) AS (set_id, copies)"
    )
    return links.union(summarise_clique_links(clique_members))
