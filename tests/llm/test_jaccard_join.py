"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from panelspark.llm import group_matrix
from panelspark.llm.components import connected_components
from panelspark.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_row_multiset,
    documents,
    replace_words,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> Counter:
    def build_shingles(text: str | None) -> set:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        expected[
            doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i])
        ] += 1
    return expected


def generate_near_duplicate_texts() -> list[str]:
    """Generate duplicates, a large near-duplicate cluster, a chain, shared passages and pairs at the threshold."""
    rng = random.Random(0)
    base_text = generate_text(120, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(20_000, 3)
    texts = [
        base_text,
        generate_text(80, 4),
        base_text.upper().replace("É", "é"),
        "Two words",
        "two\tWORDS",
        "two",
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(150)
    ]
    chain_words = generate_text(200, 5).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        f"{passage} {generate_text(suffix_length, 100 + suffix_length)}"
        for suffix_length in range(60)
    ]
    threshold_words = generate_text(55, 6).split()
    texts += [" ".join(threshold_words[:length]) for length in (35, 44, 54)]
    return [
        *texts,
        long_text,
        replace_words(long_text, 7, 9000),
        "la " * 500,
        "la " * 7,
    ]


@pytest.mark.parametrize(
    ("width", "percent", "spread"), [(5, 80, False), (2, 55, True)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, limits, monkeypatch, width, percent, spread
):
    monkeypatch.setattr(group_matrix, "_TOKENS_PER_GROUP", 5000)
    monkeypatch.setattr(group_matrix, "_CELLS_PER_PRODUCT", 2000)
    monkeypatch.setattr(group_matrix, "_PAIRS_PER_COPY", 3)
    if spread:
        limits(broadcast_bytes=0)
    rows = build_rows_with_edge_cases(generate_near_duplicate_texts())
    clusters_df = cluster_near_duplicates(documents(spark, rows), width, percent)
    assert to_row_multiset(clusters_df) == brute_force_clusters(rows, width, percent)


def test_large_clique_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_candidate_pairs = group_matrix._candidate_pairs
    non_clique_counts = []

    def spy_candidate_pairs(groups, percent):
        non_clique_counts.append(groups.filter("clique IS NULL").count())
        return original_candidate_pairs(groups, percent)

    monkeypatch.setattr(group_matrix, "_candidate_pairs", spy_candidate_pairs)
    base_text = generate_text(150, 1)
    near_duplicates = [
        (n, replace_words(base_text, n % 150).replace("edit", f"copy{n}-"))
        for n in range(5000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, near_duplicates))
    assert to_row_multiset(clusters_df, "component_id", "n_links") == {
        (0, 4999): 5000
    } and non_clique_counts == [0]


def test_skewed_group_to_clique_join_is_split_across_partitions(spark, limits):
    limits(group_rows=100)
    field_exprs = (f"id AS `{name}`" for name in group_matrix._Group._fields)
    groups_df = spark.range(3001).selectExpr(
        "id AS `group`", "least(id, 1) AS `column`", *field_exprs
    )
    column_pairs_df = spark.createDataFrame(
        [(1, 0)], "query_column long, target_column long"
    )
    joined_df = group_matrix._join_group_pairs(groups_df, column_pairs_df)
    rows = joined_df.select(
        "query.union", "target.union", spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == [(group, 0) for group in range(1, 3001)]
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 1000


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(200, 1)
    other_text = generate_text(50, 2)
    retained_rows = [
        (3, replace_words(text, 9)),
        (4, other_text),
        (4, "same id"),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    duplicate_rows = [
        (5, text),
        (None, text),
        (3, replace_words(text, 9)),
        (9, other_text),
        (8, None),
    ]
    docs_df = documents(spark, retained_rows + duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_row_multiset(deduplicated_df) == Counter(
        (*row, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in retained_rows
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_long_path_and_star_graphs(spark):
    def node_id(number: int) -> str:
        return hashlib.md5(str(number).encode()).hexdigest()

    edges = (
        [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 200)] + [(7, 7)]
    )
    edges_df = spark.createDataFrame(
        [tuple(map(node_id, edge)) for edge in edges], ["node", "other"]
    )
    labels = dict(connected_components(edges_df).collect())
    assert {labels[node_id(n)] for n in range(41)} == {labels[node_id(0)]}
    assert (
        {labels[node_id(n)] for n in range(100, 200)}
        == {labels[node_id(100)]}
        != {labels[node_id(0)]}
    )
