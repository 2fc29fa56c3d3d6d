"""Pearson correlation matrices computed over pairwise-complete observations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit, posexplode, when

from panelspark.functions.association import pearson_correlation, clamp_correlation
from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.functions.values import TOLERANCE
from panelspark.operators.grids import build_lower_triangle_pairs
from panelspark.operators.reshape import align_to_target_dates
from panelspark.operators.selection import get_numeric_columns, filter_valid_readings
from panelspark.operators.skew import LookupTable
from panelspark.study import CELL_KEYS, MOOD
from panelspark.workspace import materialize


def _build_matrix_cells(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one ``(i, a, j, b)`` row per cell of the square matrix over the column ``names``."""
    names_array = lit(list(names)).cast("array<string>")
    rows_df = spark.range(1, numPartitions=1).select(
        posexplode(names_array).alias("i", "a")
    )
    return rows_df.select("*", posexplode(names_array).alias("j", "b"))


def compute_column_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair of ``columns`` (default: all numeric columns).

    The first pass computes the means, used to centre the values for numerical stability. The second
    computes each sum once per null pattern, and each pair then combines the patterns in which both
    columns are non-null. This needs far fewer aggregation buffers than one aggregate per pair.
    """
    columns = list(columns or get_numeric_columns(df))
    indices = range(len(columns))
    numeric_df = df.selectExpr(
        *(f"double({quoted(columns[i])}) AS x{i}" for i in indices)
    )
    [column_stats] = numeric_df.selectExpr(
        *(f"(coalesce(avg(x{i}), 0), count(x{i}) < count(*))" for i in indices)
    ).collect()
    indices_with_nulls = [i for i in indices if column_stats[i][1]]

    def column_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(i=i) for i in indices)})"

    def product_sums_sql(i: int) -> str:
        return (
            f"array({', '.join(f'sum(x{min(i, j)} * x{max(i, j)})' for j in indices)})"
        )

    pattern_stats_df = (
        numeric_df.selectExpr(
            *(f"x{i} - {column_stats[i][0]!r}D AS x{i}" for i in indices)
        )
        .groupBy(*(isnull(f"x{i}") for i in indices_with_nulls))
        .agg(
            *to_aliased_columns(
                n="count(*)",
                sums=column_array_sql("sum(x{i})"),
                lows=column_array_sql("min(x{i})"),
                highs=column_array_sql("max(x{i})"),
                products=f"array({', '.join(map(product_sums_sql, indices))})",
            )
        )
    )

    def comoment_sql(a: str, b: str) -> str:
        return f"(sum(products[{a}][{b}]) - sum(sums[{a}]) * sum(sums[{b}]) / sum(n))"

    pearson_sql = f"try_divide({comoment_sql('i', 'j')}, sqrt({comoment_sql('i', 'i')} * {comoment_sql('j', 'j')}))"
    both_vary_sql = "min(lows[i]) < max(highs[i]) AND min(lows[j]) < max(highs[j])"
    explode_indices_sql = f"explode(sequence(0, {len(columns) - 1}))"
    correlations_df = (
        pattern_stats_df.selectExpr("*", f"{explode_indices_sql} AS i")
        .selectExpr("*", f"{explode_indices_sql} AS j")
        .filter("products[i][j] IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            *to_aliased_columns(
                n="sum(n)", r=f"if({both_vary_sql}, if(i = j, 1, {pearson_sql}), NULL)"
            )
        )
    )
    return (
        _build_matrix_cells(df.sparkSession, columns)
        .join(correlations_df, ["i", "j"], "left")
        .select(
            *to_aliased_columns(column_a="a", column_b="b", n="coalesce(n, 0)"),
            clamp_correlation(col("r")).alias("r"),
        )
    )


class CorrelationResult(NamedTuple):
    """The lower-triangle matrix, rejected duplicate keys, and variables with no accepted rows."""

    matrix: DataFrame
    refused: DataFrame
    without_cells: DataFrame


def compute_variable_correlations(
    observations: DataFrame, variables: DataFrame
) -> CorrelationResult:
    """Correlate each pair of variables over readings that share a participant and timestamp.

    ``variables`` has one row per ``variable``. Duplicate cell keys are rejected and treated as
    missing, even if their values match. Only non-null values are paired.
    """
    variable_lookup = LookupTable(variables.select("variable"), ["variable"])
    cells_df = materialize(
        variable_lookup.join(filter_valid_readings(observations), "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(*to_aliased_columns(row_count="count(*)", value="max(value)"))
    )
    accepted_df = cells_df.filter("row_count = 1")
    correlations_df = (
        accepted_df.filter("value IS NOT NULL")
        .groupBy("id", "time")
        .agg(*to_aliased_columns(row="sort_array(collect_list((variable, value)))"))
        .filter("array_size(row) > 1")
        .selectExpr("row", "posexplode(row) AS (earlier, first)")
        .selectExpr("first", "inline(slice(row, 1, earlier))")
        .groupBy(
            *to_aliased_columns(variable_a="first.variable", variable_b="variable")
        )
        .agg(
            count("*").alias("n"),
            pearson_correlation(col("first.value"), "value", 0).alias("r"),
        )
    )
    matrix_df = (
        build_lower_triangle_pairs(variable_lookup.table, ["variable"])
        .select(*to_aliased_columns(variable_a="a.variable", variable_b="b.variable"))
        .join(correlations_df, ["variable_a", "variable_b"], "left")
        .fillna(0, "n")
    )
    missing_variables_df = variable_lookup.table.subtract(
        accepted_df.select("variable").distinct()
    )
    return CorrelationResult(
        matrix_df, cells_df.filter("row_count > 1").drop("value"), missing_variables_df
    )


def compute_usage_correlations(daily: DataFrame, target: str = MOOD) -> DataFrame:
    """Correlate ``daily_rollup`` variables, using the mean for the target and totals for the rest.

    Only days on which the target has a row are used, and missing values count as 0. Each series is
    collected into a z-score vector, bounded by the number of days, so correlation is a dot product.
    """
    amount = when(col("variable") == target, col("target_mean")).otherwise(col("total"))
    z_scores_sql = "transform(days.amount, amount -> (amount - mean) / spread)"
    vectors_df = (
        align_to_target_dates(daily, target)
        .withColumn("amount", amount)
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                days="sort_array(collect_list((obs_date, amount)))",
                mean="avg(amount)",
                spread="stddev_pop(amount)",
                n="count(*)",
                varies=f"max(amount) - min(amount) >= {TOLERANCE}",
            )
        )
        .select(
            "variable", "n", *to_aliased_columns(z=f"if(varies, {z_scores_sql}, NULL)")
        )
    )
    r = expr(
        "aggregate(zip_with(a.z, b.z, (x, y) -> x * y), 0D, (sum, xy) -> sum + xy) / a.n"
    )
    return (
        build_lower_triangle_pairs(materialize(vectors_df), ["variable"])
        .select(
            *to_aliased_columns(
                variable_a="a.variable", variable_b="b.variable", n="a.n"
            ),
            r.alias("r"),
        )
        .withColumn("r", clamp_correlation(col("r")))
    )
