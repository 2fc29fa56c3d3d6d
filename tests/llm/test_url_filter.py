"""Test URL rules, and check host reputation against closed-form PageRank. All hosts are fake."""

import random
from collections import Counter

import numpy as np
import pytest

from panelspark.llm.queries import URL_RULES
from panelspark.llm.url_filter import (
    UrlRule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    match_rules,
    build_seeds_from_rules,
)
from tests.llm.corpus import to_row_multiset, pages


def judged(crawl, rules, *override_rules: UrlRule, **pagerank_kwargs):
    reputation = compute_host_reputation(
        extract_host_links(crawl),
        build_seeds_from_rules(crawl, rules),
        **pagerank_kwargs,
    )
    return classify_urls(crawl, [*rules, *override_rules], reputation)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/en/12?q=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/en/2#x": ("example.org", "/en/2", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/"),
        "http://É.com/DE/\n": ("É.com", "/DE/\n", None),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    actual = match_rules(pages(spark, list(enumerate(cases))), URL_RULES).orderBy(
        "page_id"
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert [row[1:] for row in actual.collect()] == [
        (*case, verdicts.get(case[2])) for case in cases.values()
    ]


def test_reputation_matches_closed_form_pagerank(spark, limits):
    limits(group_rows=10, broadcast_bytes=0)
    rng, hosts = random.Random(0), range(40)
    edges = {(rng.choice(hosts), rng.choice(hosts)) for _ in range(50)}
    edges |= {(0, host) for host in hosts[1:30]}
    links = spark.createDataFrame(sorted(edges), ["host", "target"])
    seeds = spark.createDataFrame(
        [(0, 1.0, None), (5, 0.5, 1.0)], ["host", "trusted", "blocked"]
    )

    def solve_pagerank(graph_edges: set, seed_weights: dict) -> np.ndarray:
        transitions = np.zeros((40, 40))
        transitions[tuple(zip(*graph_edges))] = 1
        transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
        return 0.8 * np.linalg.solve(
            np.eye(40) - 0.2 * transitions.T, [seed_weights.get(h, 0) for h in hosts]
        )

    actual = np.zeros((2, 40))
    for row in compute_host_reputation(
        links, seeds, damping=0.2, tolerance=1e-3
    ).collect():
        actual[:, row.host] = row.trust, row.distrust
    expected = solve_pagerank(edges, {0: 1, 5: 0.5}), solve_pagerank(
        {(b, a) for a, b in edges}, {5: 1}
    )
    assert np.abs(actual - expected).sum() < 2.5e-3


def test_hosts_are_penalized_for_outbound_but_not_inbound_links(spark):
    def build_links_html(*hosts: str) -> str:
        return "".join(f"<A class=x HREF='HTTPS://{host}/page'>" for host in hosts)

    crawl = {
        "https://good.test/": (build_links_html("vouched.test"), "allow"),
        "https://spam.test/": (build_links_html("victim.test"), "block"),
        "https://farm.test/": (
            build_links_html("SPAM.test", "farm.test") + "x" * 10**6,
            "block",
        ),
        "https://farm.test/pardoned": (None, "allow"),
        "https://feeder.test/": ('<a href=//farm.test><a href="/local">', "block"),
        "https://vouched.test/": (build_links_html("spam.test"), "allow"),
        "https://victim.test/": (
            '<a data-href="//spam.test"><img src="//spam.test">',
            "allow",
        ),
        None: (build_links_html("spam.test"), "allow"),
    }
    rules = [UrlRule("allow", "good.test", "/"), UrlRule("block", "spam.test", "/")]
    allow_override = UrlRule("allow", "farm.test", "/pardoned")
    rows = [
        (i or None, url, html) for i, (url, (html, _)) in enumerate(crawl.items())
    ] * 2
    assert to_row_multiset(
        judged(pages(spark, rows), rules, allow_override), "page_id", "verdict"
    ) == Counter((page_id, crawl[url][1]) for page_id, url, _ in rows)


@pytest.mark.parametrize(
    "unrelated", ["https://other{}.org/", "https://other{}.com/de/"]
)
def test_unrelated_seeds_do_not_affect_verdicts(spark, unrelated):
    linked_rows = [
        (0, "https://farm.net/", "<a href=//spam.com>"),
        (1, "https://spam.com/de/", None),
    ]
    unrelated_rows = [(i, unrelated.format(i), None) for i in range(2, 3002)]
    baseline, with_unrelated = (
        judged(pages(spark, rows), URL_RULES)
        .filter("page_id < 2")
        .orderBy("page_id")
        .collect()
        for rows in (linked_rows, linked_rows + unrelated_rows)
    )
    assert (baseline[0].verdict, baseline[0].distrust) == (
        "block",
        pytest.approx(0.85 * 0.15),
    )
    assert with_unrelated == baseline


def test_link_cycle_converges_to_correct_verdict_near_threshold(spark):
    rows = [
        (0, "https://farm.net/", "<a href=//spam.com>"),
        (1, "https://spam.com/de/", "<a href=//farm.net>"),
    ]
    crawl = pages(spark, rows)
    exact_distrust = 0.2 * 0.8 / (1 - 0.2**2)
    reputation = compute_host_reputation(
        extract_host_links(crawl), build_seeds_from_rules(crawl, URL_RULES), damping=0.2
    )
    verdicts = classify_urls(
        crawl, URL_RULES, reputation, min_distrust=exact_distrust - 1e-6
    )
    assert to_row_multiset(verdicts, "verdict") == {("block",): 2}


def test_size_estimates_do_not_compound_across_shuffle_join_iterations(spark, limits):
    limits(broadcast_bytes=0)
    links = spark.range(4).selectExpr("id AS host", "id + 1 AS target")
    seeds = spark.range(1).selectExpr("id AS host", "1 AS trusted", "0 AS blocked")
    reputation = compute_host_reputation(links, seeds)
    assert reputation.count() == 5
    assert (
        reputation._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**70
    )


def test_empty_crawl_and_invalid_damping(spark):
    assert judged(pages(spark, []), URL_RULES).count() == 0
    with pytest.raises(ValueError):
        judged(pages(spark, []), [], damping=1)
