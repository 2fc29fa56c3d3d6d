"""K-nearest-neighbour imputation within each series, and cross-validation to choose ``k``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.census import ReadingStats
from panelspark.operators.neighbours import find_nearest_readings
from panelspark.workspace import materialize


def _mean_of_first_k_sql(array_expr: str, k: int) -> str:
    """Build SQL for the unweighted mean of an array's first ``k`` elements, or null if it is empty.

    The sum is unrolled so that it uses Spark's code generation, whereas ``aggregate`` is interpreted.
    """
    sum_sql = " + ".join(
        f"coalesce(get({array_expr}, {index}), 0)" for index in range(k)
    )
    return f"try_divide({sum_sql}, least({k}, array_size({array_expr})))"


def impute_from_neighbours(
    readings: DataFrame,
    k: int = 10,
    ignored_fields: Collection[str] = (),
    census: ReadingStats | None = None,
) -> DataFrame:
    """Impute each missing value with the mean of the ``k`` nearest observed values in its series.

    Distance follows :func:`find_nearest_readings`, excluding the time fields in ``ignored_fields``.

    Adds ``was_missing`` and ``donors``, the number of values averaged. Imputed rows are never used
    as donors, and an all-null series stays null. Only series with missing values are shuffled, and
    only imputed rows are materialized; observed rows pass through unchanged. Passing precomputed
    statistics as ``census`` avoids an extra pass over the readings.
    """
    series_counts = census and census.series.select(
        "*", *to_aliased_columns(targets="row_count - n", donors="n")
    )
    missing_df = find_nearest_readings(
        readings, expr("value IS NULL"), k, ignored_fields, series_counts
    )
    sum_sql = "aggregate(neighbours.value, 0D, (total, one) -> total + one)"
    imputed_df = missing_df.withColumns(
        {
            "value": expr(f"try_divide({sum_sql}, array_size(neighbours))"),
            "was_missing": lit(True),
            "donors": expr("array_size(neighbours)"),
        }
    )
    observed_df = readings.filter("value IS NOT NULL").select(
        "*", *to_aliased_columns(was_missing="false", donors="0")
    )
    return observed_df.unionByName(materialize(imputed_df.drop("neighbours")))


def cross_validate_neighbour_counts(
    readings: DataFrame, k_values: Sequence[int] = (1, 3, 5, 10, 20)
) -> DataFrame:
    """Compute the leave-one-out imputation error per variable and number of neighbours ``k``.

    Each observed value is predicted from the rest of its series, reusing one search with the largest
    ``k`` for all ``k_values``. ``is_best`` marks the lowest ``rmse``; ties go to the smaller ``k``.
    """
    observed_df = readings.filter("value IS NOT NULL")
    search_k = max(k_values) + 1
    # A row is absent from its own neighbour list only if enough earlier rows are at distance zero.
    self_position_sql = (
        f"coalesce(nullif(int(array_position(neighbours.seq, seq)), 0), {search_k})"
    )
    other_values_sql = (
        f"concat(slice(found, 1, own - 1), slice(found, own + 1, {search_k}))"
    )
    errors_sql = ", ".join(
        f"{k}, {_mean_of_first_k_sql('others', k)} - value" for k in k_values
    )
    rmse_window = Window.partitionBy("variable").orderBy(F.round("rmse", 9), "k")
    return (
        find_nearest_readings(observed_df, lit(True), search_k)
        .select(
            "variable",
            "value",
            *to_aliased_columns(found="neighbours.value", own=self_position_sql),
        )
        .select("variable", "value", *to_aliased_columns(others=other_values_sql))
        .selectExpr("variable", f"explode(map({errors_sql})) AS (k, error)")
        .groupBy("variable", "k")
        .agg(
            *to_aliased_columns(
                n="count(error)", mae="avg(abs(error))", rmse="sqrt(avg(error * error))"
            )
        )
        .filter("n > 0")
        .withColumn("is_best", row_number().over(rmse_window) == 1)
    )
