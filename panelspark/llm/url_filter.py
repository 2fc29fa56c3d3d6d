"""Allow or block pages using explicit URL rules, falling back to link-based host reputation.

Trust propagates forward along links from trusted hosts. Distrust propagates backward from blocked
hosts, because a host controls its outbound links but not its inbound links.

Every row gets a verdict, including duplicates and rows with a null id. Links are extracted from the
full HTML and deduplicated; null HTML has no links. Other columns are ignored, and an empty input
produces an empty result.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from panelspark.functions.columns import to_aliased_columns
from panelspark.llm.pagerank import personalised_pagerank
from panelspark.operators.skew import join_lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1)).alias("host")


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching rule takes precedence, with ties going to the first. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url_parts = pages.select(
        "page_id", _extract_host(), _extract_url_part(2).alias("path")
    )
    return url_parts.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(host, target)`` links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1))
    return (
        pages.select(_extract_host(), explode(targets).alias("target"))
        .withColumn("target", _ascii_lower(col("target")))
        .filter("host NOT IN ('', target)")
        .distinct()
    )


def build_seeds_from_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the ``trusted`` and ``blocked`` page fractions of each ``host`` matched by a rule."""
    fractions = to_aliased_columns(
        trusted="count_if(verdict = 'allow') / count(*)",
        blocked="count_if(verdict = 'block') / count(*)",
    )
    return (
        match_rules(pages, rules)
        .groupBy("host")
        .agg(*fractions)
        .filter("trusted + blocked > 0")
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, **pagerank_kwargs: float
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for each ``host`` reachable from a seed.

    ``seeds`` holds per-host ``trusted`` and ``blocked`` weights; null is treated as 0.
    ``pagerank_kwargs`` are passed to :func:`~panelspark.llm.pagerank.personalised_pagerank`, which
    propagates both scores in the same iterations.
    """
    edges = links.selectExpr(
        "stack(2, 'trust', host, target, 'distrust', target, host) AS (graph, node, target)"
    )
    seed_weights = seeds.selectExpr(
        "host AS node",
        "stack(2, 'trust', double(trusted), 'distrust', double(blocked)) AS (graph, mass)",
    )
    ranks = personalised_pagerank(
        edges, seed_weights.filter("mass > 0"), **pagerank_kwargs
    )
    agg_exprs = {
        name: f"sum(if(graph = '{name}', rank, 0))" for name in ("trust", "distrust")
    }
    return ranks.groupBy(col("node").alias("host")).agg(
        *to_aliased_columns(**agg_exprs)
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: DataFrame,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Apply :func:`match_rules`, add ``trust`` and ``distrust``, and fill in missing verdicts.

    If no rule matches, a page is blocked when its host's distrust is at least ``min_distrust`` and
    more than ``distrust_ratio`` times its trust. Pages with a missing or unknown host are therefore
    allowed.
    """
    scored = join_lookup(match_rules(pages, rules), reputation, ["host"])
    scored = scored.fillna(0, ["trust", "distrust"])
    trust = col("trust")
    distrust = col("distrust")
    is_distrusted = (distrust >= min_distrust) & (distrust > trust * distrust_ratio)
    verdict = coalesce(
        "verdict", when(is_distrusted, "block").otherwise("allow")
    ).alias("verdict")
    return scored.select("page_id", "host", "path", "rule", verdict, trust, distrust)
