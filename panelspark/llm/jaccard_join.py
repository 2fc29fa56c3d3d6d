"""Near-duplicate document clustering using an exact Jaccard join on word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit
hashes. The texts are scanned three times and rehashed on each pass, which is cheaper than
materializing their shingles:

1. Deduplicate identical shingle sets, counting the copies of each.
2. Find the shingles each set shares with any other. Sets that share too few cannot link.
3. Join the remaining sets using :mod:`~panelspark.llm.group_matrix`.

Texts are compared in full. Other columns never affect the result, whatever their names, and empty
input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.batches import Batches, map_batches, split_batches_by_bytes
from panelspark.llm.components import connected_components
from panelspark.llm.expressions import pack_input_row, row_key, sanitized_text
from panelspark.llm.group_matrix import link_similar_sets
from panelspark.llm.shingle_sets import (
    estimate_shingle_frequencies,
    set_id,
    find_shared_shingles,
    compute_shingle_sets,
    to_short_ids,
)
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.workspace import materialize, materialize_and_measure

_CANDIDATE_SET_SCHEMA = pa.schema(
    {
        "set_id": pa.binary(),
        "size": pa.int64(),
        "copies": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "probes": pa.list_(pa.int64()),
        "family": pa.int64(),
    }
)


def _compute_set_metadata(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key`` with the ids and ``size`` of its shingle set."""

    def compute_metadata(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            sets = compute_shingle_sets(batch["text"], width)
            ids = list(map(set_id, sets))
            sizes = list(map(len, sets))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "set_id": ids,
                    "short_id": to_short_ids(ids),
                    "size": sizes,
                }
            )

    schema = texts.select("key").schema.add("set_id", "binary").add("short_id", "long")
    return map_batches(texts, compute_metadata, schema.add("size", "long"))


def _build_candidate_set(
    shingles: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict | None:
    """Return a set's shared tokens, probes and family, or None if it shares too few tokens to link.

    Probes use prefix filtering: a similar set can miss at most k tokens, so it must contain one of
    the k + 1 rarest. The family is the minimum hash among tokens of near-median frequency, which
    is unlikely to change because of a few edits or a boilerplate line.
    """
    tokens = shingles[frequencies > 0].view(np.int64)
    frequencies = frequencies[frequencies > 0]
    min_overlap = -(-percent * len(shingles) // 100)
    if len(tokens) < min_overlap:
        return None
    rarest_first = np.argsort(frequencies, kind="stable")
    median = frequencies[rarest_first[len(tokens) // 2]]
    return {
        "set_id": set_id(shingles),
        "size": len(shingles),
        "tokens": tokens,
        "probes": tokens[rarest_first[: len(tokens) - min_overlap + 1]],
        "family": tokens[
            (2 * frequencies >= median) & (frequencies <= 2 * median)
        ].min(),
    }


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build the group matrix input from one text for each of the ``candidates``."""

    def build_sets(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            rows = []
            records = batch.select(["copies", "report"]).to_pylist()
            for shingles, record in zip(
                compute_shingle_sets(batch["text"], width), records
            ):
                if row := _build_candidate_set(
                    shingles,
                    estimate_shingle_frequencies(shingles, record["report"]),
                    percent,
                ):
                    rows.append(row | {"copies": record["copies"]})
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SET_SCHEMA)

    candidate_texts = join_lookup(
        texts, candidates.select("key"), ["key"], "left_semi"
    ).dropDuplicates(["key"])
    return map_batches(
        candidate_texts.join(candidates, "key"),
        build_sets,
        from_arrow_schema(_CANDIDATE_SET_SCHEMA),
    )


def _assign_clusters(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``key``, ``size``, ``n_links`` and ``leader`` (its cluster's minimum key)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = docs.select(row_key(), sanitized_text())
    metadata, totals = materialize_and_measure(
        _compute_set_metadata(texts, width), size="coalesce(sum(size), 0)"
    )
    sets = materialize(
        metadata.where("size > 0")
        .groupBy("set_id", "short_id", "size")
        .agg(*to_aliased_columns(copies="count(*)", key="min(key)"))
    )
    candidates = materialize(
        sets.join(
            find_shared_shingles(texts.select("text"), width, totals.size), "short_id"
        )
        .where(f"100 * most_shared >= {percent} * size")
        .select("key", "copies", "report")
    )
    candidate_sets = materialize(
        _build_candidate_sets(texts, candidates, width, percent)
    )
    links = materialize(link_similar_sets(candidate_sets, percent))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_sets = degrees.join(connected_components(links), "node").withColumnRenamed(
        "node", "set_id"
    )
    members = materialize(
        sets.join(linked_sets, "set_id", "left")
        .selectExpr(
            "set_id",
            "key",
            "coalesce(component, set_id) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .where("n_links > 0")
    )
    leaders = members.groupBy("component").agg(F.min("key").alias("leader"))
    clusters = join_lookup(members, leaders, ["component"]).select(
        "set_id", "n_links", "leader"
    )
    return join_lookup(metadata, clusters, ["set_id"]).select(
        "key",
        "size",
        *to_aliased_columns(
            n_links="coalesce(n_links, 0)", leader="coalesce(leader, key)"
        ),
    )


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``percent`` / 100. ``component_id`` is the smallest id in the row's connected component,
    including its own, and ``n_links`` is the number of other rows it links to directly.

    A text shorter than ``width`` words is a single shingle. A null or blank text has no shingles
    and no links. Duplicate rows link to each other. ``component_id`` is null only if every id in
    the cluster is null.
    """
    return _assign_clusters(docs, width, percent).selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. Ties are broken by text hash, and rows with the same id and text are
    deduplicated.
    """
    grouped = _assign_clusters(docs, width, percent).groupBy(
        "key", expr("key = leader").alias("leads")
    )
    duplicates = LookupTable(
        grouped.count().where("count > 1 OR NOT leads"),
        ["key"],
        "count",
        leaders="count_if(leads)",
    )
    flagged = duplicates.join(pack_input_row(docs, row_key()))
    deduplicated = flagged.where("leads IS NULL")
    if duplicates.measured.leaders:
        deduplicated = deduplicated.union(
            flagged.where("leads").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
