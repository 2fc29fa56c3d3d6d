"""Per-variable profiling. Names are matched exactly, and rows with a null variable are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.text import format_decimal, format_or_dash
from panelspark.functions.values import sample_skewness, sample_std, snap_to_zero
from panelspark.operators.ordering import with_global_row_number, with_group_row_number
from panelspark.operators.outliers import is_discrete
from panelspark.operators.quartiles import compute_group_quartiles
from panelspark.operators.skew import join_lookup
from panelspark.workspace import materialize

# A variable with more distinct values than this is charted as continuous. Cleaning uses a separate
# rule, ``outliers.is_discrete``, and the two can disagree.
MAX_CATEGORIES = 10

_MODE_EXPR = "max_by(value, (n, -value)) FILTER (WHERE value IS NOT NULL)"

# Column headings of the published variable report, in output order.
_REPORT_HEADINGS = {
    "variable": "Variable",
    "kind": "Type",
    "records": "Records",
    "missing_pct": "Missing (%)",
    "min_value": "Min",
    "max_value": "Max",
    "mean": "Mean",
    "median": "Median",
    "std_dev": "Std Dev",
    "unique_values": "Unique Values",
    "most_frequent": "Most Frequent",
}


def variable_kind_label() -> Column:
    """Return a ``Continuous`` or ``Categorical`` label based on the ``is_continuous`` column."""
    return F.expr("if(is_continuous, 'Continuous', 'Categorical') AS kind")


def summarize_variables(observations: DataFrame) -> DataFrame:
    """Compute summary statistics per variable in a single pass, without a large shuffle.

    ``is_continuous`` uses a theta sketch, which is exact up to 64 values. That is well above the
    threshold, so the distinct values themselves never need to be shuffled.
    """
    # Adding zero normalizes -0.0 to 0.0.
    distinct_count_sql = "theta_sketch_estimate(theta_sketch_agg(value + 0D, 6))"
    return (
        observations.filter("variable IS NOT NULL")
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                first_seq="min(seq)",
                row_count="count(*)",
                n="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean="avg(value)",
                is_continuous=f"{distinct_count_sql} > {MAX_CATEGORIES}",
            ),
            sample_std("value").alias("std_dev"),
            sample_skewness("value").alias("skewness"),
        )
    )


def build_variable_inventory(summary_df: DataFrame) -> DataFrame:
    """List value ranges from :func:`summarize_variables`, ranked by first appearance and by size."""
    stat_cols = ["min_value", "max_value", "mean"]
    inventory_df = summary_df.select("variable", "first_seq", "row_count", *stat_cols)
    ranked_df = with_global_row_number(
        inventory_df.filter("variable IS NOT NULL"), ["first_seq"]
    )
    return with_global_row_number(
        ranked_df, [desc("row_count"), "variable"], "size_rank"
    ).selectExpr(
        "variable", "first_seq", "int(place)", "row_count", "int(size_rank)", *stat_cols
    )


def compute_value_counts(observations: DataFrame) -> DataFrame:
    """Materialize the row count ``n`` and ``first_seq`` per variable and value, including nulls."""
    grouped = observations.filter("variable IS NOT NULL").groupBy("variable", "value")
    return materialize(
        grouped.agg(*to_aliased_columns(n="count(*)", first_seq="min(seq)"))
    )


def _aggregate_value_counts(value_counts_df: DataFrame) -> DataFrame:
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return value_counts_df.groupBy("variable").agg(
        *to_aliased_columns(
            first_seq="min(first_seq)",
            row_count="sum(n)",
            n=f"coalesce(sum(n) {non_null_filter}, 0)",
            distinct_values="count(value)",
            min_value="min(value)",
            max_value="max(value)",
            mean=f"sum(n * value) / sum(n) {non_null_filter}",
            mode=_MODE_EXPR,
        )
    )


def summarize_value_counts(value_counts_df: DataFrame) -> DataFrame:
    """Derive :func:`summarize_variables` output from value counts, plus ``distinct_values`` and ``mode``."""
    stats_df = materialize(_aggregate_value_counts(value_counts_df))
    moments_df = (
        join_lookup(
            value_counts_df, stats_df.select("variable", "mean"), ["variable"], "inner"
        )
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                **{
                    f"m{power}": f"sum(n * pow(value - mean, {power}))"
                    for power in (2, 3)
                }
            )
        )
    )
    skewness_sql = "try_divide(n * sqrt(n - 1) * m3, (n - 2) * pow(m2, 1.5D))"
    return stats_df.join(moments_df, "variable").select(
        *stats_df.columns,
        *to_aliased_columns(
            is_continuous=f"distinct_values > {MAX_CATEGORIES}",
            std_dev="if(n < 2, NULL, if(distinct_values = 1, 0, sqrt(m2 / (n - 1))))",
            skewness=f"if(n < 3, NULL, if(distinct_values = 1, 0, {skewness_sql}))",
        ),
    )


def compute_value_frequencies(observations: DataFrame) -> DataFrame:
    """Count each variable's values and rank them by value. ``is_mode`` marks the smallest mode."""
    value_counts_df = compute_value_counts(observations).filter("value IS NOT NULL")
    modes_df = value_counts_df.groupBy("variable").agg(
        *to_aliased_columns(mode=_MODE_EXPR)
    )
    ranked_df = with_group_row_number(value_counts_df, ["variable"], ["value"])
    return join_lookup(ranked_df, modes_df, ["variable"], "inner").selectExpr(
        "variable", "place", "value", "n", "value = mode AS is_mode"
    )


def _with_quartiles(summary_df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
    group_sizes_df = summary_df.selectExpr("variable", "distinct_values AS row_count")
    quartiles_df = compute_group_quartiles(
        value_counts_df, ["variable"], weight="n", sizes=group_sizes_df
    )
    return summary_df.join(quartiles_df.drop("n"), "variable", "left")


def compute_robust_statistics(observations: DataFrame) -> DataFrame:
    """Compute each variable's median, interquartile range, min, max and ``is_discrete`` flag."""
    value_counts_df = compute_value_counts(observations)
    return _with_quartiles(
        materialize(_aggregate_value_counts(value_counts_df)), value_counts_df
    ).select(
        "variable",
        "row_count",
        "distinct_values",
        "median",
        snap_to_zero(F.expr("q3 - q1")).alias("iqr"),
        "min_value",
        "max_value",
        is_discrete("distinct_values", "row_count").alias("is_discrete"),
    )


def build_variable_report(
    value_counts_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Build a report row per variable in :func:`summarize_value_counts`, ranked by first appearance.

    Continuous variables report their range, mean, median and standard deviation. Categorical
    variables report their mode.
    """

    def if_continuous(name: str) -> Column:
        return when(col("is_continuous"), col(name))

    return with_global_row_number(
        _with_quartiles(summary_df, value_counts_df), ["first_seq"]
    ).select(
        "variable",
        col("place").cast("int"),
        variable_kind_label(),
        col("n").alias("records"),
        format_decimal(F.expr("100 * (row_count - n) / row_count"), 1).alias(
            "missing_pct"
        ),
        *(if_continuous(name).alias(name) for name in ("min_value", "max_value")),
        *(
            format_or_dash(format_decimal(if_continuous(name), 2)).alias(name)
            for name in ("mean", "median", "std_dev")
        ),
        *to_aliased_columns(
            unique_values="distinct_values",
            most_frequent="if(is_continuous, NULL, mode)",
        ),
    )


def format_variable_report(report_df: DataFrame) -> DataFrame:
    """Sort :func:`build_variable_report` output, apply the headings and show nulls as dashes."""
    formatted_cols = [
        format_or_dash(name).alias(heading)
        for name, heading in _REPORT_HEADINGS.items()
    ]
    return report_df.orderBy("place").select(formatted_cols)


def estimate_distinct_counts(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct participants, dates and values per variable with HyperLogLog sketches.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """

    def approx_distinct_sql(expr: str) -> str:
        hash_sql = f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {precision}))"

    return (
        observations.filter("variable IS NOT NULL")
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                participants=approx_distinct_sql("id"),
                dates=approx_distinct_sql("date(time)"),
                distinct_values=approx_distinct_sql("value + 0D"),
            )
        )
    )
