"""Tests that quality counts match a reference implementation and calibrated cutoffs meet their risk bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from panelspark.llm.quality import (
    calibrate_cutoffs,
    evaluate_quality,
    drop_low_quality_documents,
)
from panelspark.llm.risk_control import binomial_cdf, certify_cutoffs, propose_cutoffs
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    generate_text,
    table,
    build_rows_with_edge_cases,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
EXAMPLES_SCHEMA = "stratum string, good boolean, signals array<double>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_and_base_rules_without_labels(spark):
    repeated_passage = generate_text(15, 1)
    rows = build_rows_with_edge_cases(
        [
            generate_text(49, 2),
            generate_text(50, 3),
            f"{repeated_passage} {generate_text(30, 4)} {repeated_passage}",
            f"{repeated_passage} {generate_text(29, 4)} {repeated_passage}",
            "a a a a",
            "a b c A b c",
            "x <b>#\n\n \nx <b>#\r\nx <b>#\n \nx <b>#",
            generate_text(60_000, 5),
            "spam and eggs " * 20_000,
        ]
    )
    docs_df = documents(spark, rows)
    evaluated_df = evaluate_quality(
        docs_df, calibrate_cutoffs(docs_df, table(spark, [], LABELS_SCHEMA))
    )
    assert to_row_multiset(evaluated_df, "doc_id", *COUNT_COLUMNS, "kept") == Counter(
        (doc_id, *compute_expected_counts(text), not compute_expected_counts(text)[-1])
        for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas", evaluated_df._jdf.queryExecution().toString()
    )


def test_drops_low_quality_documents_only_in_strata_with_enough_labels(spark):
    def make_text(doc_id: int) -> str:
        # Every fifth text is corrupted on purpose.
        return generate_text(70, doc_id).replace(" ", "## " if doc_id % 5 == 0 else " ")

    langs = ["en"] * 400 + [None] * 400 + ["rare"] * 50
    docs_df = documents(
        spark, [(n, make_text(n), lang) for n, lang in enumerate(langs)]
    )
    labels = [(n, int(n % 5 > 0)) for n in range(0, len(langs), 2)]
    labels += [(2, 0), (2, 1), (3, None), (None, 0), (10**6, 0)]
    cutoffs_df = calibrate_cutoffs(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert to_row_multiset(cutoffs_df, "stratum", "n_rejected") == {
        ("en", 0): 1,
        ("", 0): 1,
    }

    filtered_df = drop_low_quality_documents(docs_df, cutoffs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_row_multiset(filtered_df, "doc_id", "kept") == Counter(
        (n, "extra") for n, lang in enumerate(langs) if n % 5 or lang == "rare"
    )
    assert set(
        to_row_multiset(evaluate_quality(docs_df, cutoffs_df), "kept", "failed_rules")
    ) == {
        (True, ""),
        (False, "symbols"),
    }


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        drop_low_quality_documents(
            empty_df, calibrate_cutoffs(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).count()
        == 0
    )


def test_binomial_cdf_matches_exact_computation(spark):
    def exact_cdf(events: int, trials: int) -> float:
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(events + 1)
        )
        return numerator / 20**trials

    cases = [(0, 1), (0, 59), (1, 93), (5, 100), (430, 10_000), (900, 20_000)]
    cdf_col = binomial_cdf(col("k"), col("n"), 0.05)
    result_df = spark.createDataFrame(cases, ["k", "n"]).select(cdf_col)
    assert [p for (p,) in result_df.collect()] == pytest.approx(
        [exact_cdf(*c) for c in cases], rel=1e-9
    )


def test_proposed_cutoffs_use_midpoints_and_ignore_uninformative_signals(spark):
    rows = [
        ("s", True, [0.01, 0.5]),
        ("s", True, [0.1, 0.2]),
        ("s", False, [0.301, 0.3]),
    ]
    assert propose_cutoffs(spark.createDataFrame(rows, EXAMPLES_SCHEMA), 2, 20) == [
        0.2,
        1,
    ]


def test_cutoffs_are_relaxed_until_they_pass_multiple_testing_correction(spark):
    """A stratum of 70 clean examples passes alone (0.95 ** 70 is 0.028) but fails when corrected for three strata."""
    rows = [("clean", True, [0.1])] * 100 + [("small", True, [0.0])] * 70
    rows += [("noisy", True, [signal]) for signal in [0.0] * 190 + [0.14] * 9 + [1.0]]
    certified_df = certify_cutoffs(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), [0.1], 0.05, 0.95
    )
    assert to_row_multiset(
        certified_df, "stratum", "n_good", "n_rejected", "cutoffs"
    ) == {
        ("clean", 100, 0, (0.1,)): 1,
        ("noisy", 200, 1, (0.1 * 1.5,)): 1,
    }


def test_risk_bound_holds_simultaneously_across_strata(spark):
    """Signals are uniform on [0, 0.5), so the proposed cutoff's true rejection rate of 6% exceeds the 5% bound."""
    rng = random.Random(0)
    rows = [(str(s), True, [rng.random() / 2]) for s in range(100) for _ in range(200)]
    certified_rows = certify_cutoffs(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), [0.47], 0.05, 0.95
    ).collect()
    assert len(certified_rows) == 100 and all(
        1 - 2 * row.cutoffs[0] <= 0.05 for row in certified_rows
    )
