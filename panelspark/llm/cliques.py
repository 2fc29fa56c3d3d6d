"""Detect cliques of near duplicates that can be linked without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality all sets within half the distance
threshold of a common centre link to each other. A clique therefore needs only a count instead of a
quadratic number of comparisons. Tables of sets use the same schema as
:func:`~panelspark.llm.group_matrix.link_similar_sets`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, array_size, col, explode

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.skew import join_lookup
from panelspark.workspace import materialize

_MIN_FAMILY_SIZE = 32


def assign_cliques(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Add a ``clique`` column with each set's clique id, or null if it is not in a clique.

    The centre of a large family is the set of tokens found in most of its members. Each family is
    keyed by a token, and its sets are compared with the centre of the largest family whose centre
    contains that token. This also captures near duplicates that an edit moved to another family.
    """
    family_sizes = sets.groupBy("family").agg(*to_aliased_columns(members="count(*)"))
    centre_tokens = materialize(
        join_lookup(
            sets,
            family_sizes.filter(f"members >= {_MIN_FAMILY_SIZE}"),
            ["family"],
            "inner",
        )
        .select(
            col("family").alias("clique"), "members", explode("tokens").alias("token")
        )
        .groupBy("clique", "members", "token")
        .count()
        .filter("2 * count > members")
    )
    centres = centre_tokens.groupBy("clique").agg(
        *to_aliased_columns(centre="collect_list(token)")
    )
    largest_clique_agg = to_aliased_columns(clique="max((members, clique)).clique")
    clique_by_family = centre_tokens.groupBy(col("token").alias("family")).agg(
        *largest_clique_agg
    )
    is_near_centre = (
        f"200 * common >= {100 + threshold_percent} * (size + size(centre) - common)"
    )
    return (
        join_lookup(
            join_lookup(sets, clique_by_family, ["family"]), centres, ["clique"]
        )
        .withColumn("common", array_size(array_intersect("tokens", "centre")))
        .select(
            *sets.columns,
            *to_aliased_columns(clique=f"if({is_near_centre}, clique, NULL)"),
        )
    )


def summarise_clique_links(members: DataFrame) -> DataFrame:
    """For each clique member, return the clique's smallest ``set_id`` and the member's link count."""
    totals = members.groupBy("clique").agg(
        *to_aliased_columns(other="min(set_id)", everyone="sum(copies)")
    )
    return join_lookup(members, totals, ["clique"], "inner").selectExpr(
        "set_id AS node", "other", "everyone - copies AS n_links"
    )
