"""Cutoff selection with a false rejection rate bounded by exact binomial tests.

Examples have a ``stratum``, a boolean ``good`` and an array of ``signals``. Each signal is a ratio
from 0 to 1, where higher is worse. An example is rejected if any signal exceeds its cutoff.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    get,
    greatest,
    lead,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    struct,
    when,
    zip_with,
)

from panelspark.functions.columns import to_aliased_columns
from panelspark.workspace import materialize_and_measure

_NUM_LEVELS = 1000
# Factors used to relax the proposed cutoffs in each stratum until they pass the test.
CUTOFF_MULTIPLIERS = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)


def exceeds_cutoffs(signals: Column, cutoffs: Column) -> Column:
    """Return a boolean array indicating whether each signal exceeds its cutoff."""
    return zip_with(signals, cutoffs, lambda signal, cutoff: signal > cutoff)


def binomial_cdf(events: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``events`` in ``trials``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        log_total = greatest(log_pmf, acc.total) + log1p(
            exp(-F.abs(log_pmf - acc.total))
        )
        return struct(log_pmf.alias("term"), log_total.alias("total"))

    log_pmf_zero = trials * math.log1p(-rate)
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), events), initial, add_term).total
    return exp(when(events == 0, log_pmf_zero).otherwise(log_cdf))


def propose_cutoffs(
    examples: DataFrame, n_signals: int, good_weight: float
) -> list[float]:
    """Return the cutoff for each signal that best separates bad examples from good ones.

    Rejecting a good example costs as much as keeping ``good_weight`` bad ones. Each cutoff is the
    midpoint between two observed histogram bins, with ties going to the higher cutoff. A signal with
    no positive gain gets a cutoff of 1, which no ratio exceeds. The histogram has at most 1,001 bins
    per signal.
    """
    histogram = (
        examples.select("good", posexplode("signals").alias("signal", "share"))
        .groupBy("signal", ceil(col("share") * _NUM_LEVELS).alias("level"))
        .agg(F.sum(when(col("good"), -good_weight).otherwise(1.0)).alias("gain"))
    )
    desc_window = Window.partitionBy("signal").orderBy(desc("level"))
    midpoint = (col("level") - 1 + lead("level").over(desc_window)) / (2 * _NUM_LEVELS)
    best_cutoffs = (
        histogram.select(
            "signal",
            F.sum("gain").over(desc_window).alias("gain"),
            midpoint.alias("cutoff"),
        )
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("signal")
        .agg(F.max(struct("gain", "cutoff")).cutoff)
    )
    cutoff_by_signal = dict(best_cutoffs.collect())
    return [cutoff_by_signal.get(signal, 1.0) for signal in range(n_signals)]


def certify_cutoffs(
    holdout: DataFrame,
    proposed_cutoffs: Sequence[float],
    max_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return the strictest multiple of the proposed ``cutoffs`` that passes in each ``stratum``.

    With probability ``confidence``, no stratum's cutoffs reject more than ``max_rejection`` of its
    good examples. Each multiple gets an exact binomial ``p_value`` from ``n_rejected`` of ``n_good``
    holdout examples, which is equivalent to comparing its Clopper-Pearson bound with the limit. The
    multiples are nested, so fixed-sequence testing applies and needs no correction; a Bonferroni
    correction is applied across strata. Strata in which no multiple passes are omitted.
    """
    candidates = [
        lit([cutoff * multiplier for cutoff in proposed_cutoffs])
        for multiplier in CUTOFF_MULTIPLIERS
    ]
    rejections = [
        array_contains(exceeds_cutoffs(col("signals"), cutoffs), True)
        for cutoffs in candidates
    ]
    stratum_counts, strata_stats = materialize_and_measure(
        holdout.filter("good")
        .groupBy("stratum")
        .agg(
            count("*").alias("n_good"),
            array(*map(count_if, rejections)).alias("rejected"),
        )
    )
    n_good = col("n_good")
    n_rejected = col("n_rejected")
    test_results = (
        stratum_counts.select(
            "stratum", n_good, posexplode("rejected").alias("rung", "n_rejected")
        )
        .filter(n_rejected <= n_good * max_rejection)
        .withColumn("p_value", binomial_cdf(n_rejected, n_good, max_rejection))
    )
    return (
        test_results.filter(col("p_value") * strata_stats.rows <= 1 - confidence)
        .groupBy("stratum", "n_good")
        .agg(
            *to_aliased_columns(
                n_rejected="max(n_rejected)", p_value="max(p_value)", rung="min(rung)"
            )
        )
        .withColumn("cutoffs", get(array(*candidates), "rung"))
        .drop("rung")
    )
