"""Shared DuckDB SQL fragments: CTEs and column expressions."""

# Stored readings, with NaN and infinite values normalized to null.
RAW_CTE = """
raw AS (
    SELECT seq, id, time, variable, CASE WHEN isfinite(value) THEN value END AS value
    FROM observations
)"""

# The deduplicated upload feed (``uploaded``) and the latest valid upload per seq (``winners``).
UPLOADED_CTE = """
uploaded AS (
    SELECT DISTINCT upload_id, received_at, seq, id, time, variable,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM observation_uploads
),
winners AS (
    SELECT * FROM uploaded
    WHERE seq IS NOT NULL AND id IS NOT NULL AND time IS NOT NULL AND variable IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at DESC, upload_id DESC) = 1
)"""

VALID_READINGS_CTE = """
placed AS (
    SELECT * FROM raw WHERE id IS NOT NULL AND time IS NOT NULL AND variable IS NOT NULL
)"""


def mood_class_sql(rating: str) -> str:
    """Return a SQL expression that maps a rating to its mood class."""
    return f"CASE WHEN round({rating}, 9) < 4 THEN 0 WHEN round({rating}, 9) <= 6 THEN 1 ELSE 2 END"


def sample_std_sql(value: str, over: str = "") -> str:
    """Return a SQL expression for the sample standard deviation, exactly 0 for constant values."""
    return f"""CASE WHEN count({value}) {over} < 2 THEN NULL
        WHEN min({value}) {over} = max({value}) {over} THEN 0
        ELSE stddev_samp({value}) {over} END"""


def quartiles_sql(value: str, over: str = "") -> str:
    """Return SQL expressions for the ``q1``, ``median`` and ``q3`` columns."""
    return f"""quantile_cont({value}, 0.25) {over} AS q1,
        quantile_cont({value}, 0.5) {over} AS median,
        quantile_cont({value}, 0.75) {over} AS q3"""


def box_plots_cte(key: str) -> str:
    """Return CTEs that define ``boxes``, the box plot statistics grouped by ``key``.

    Requires a ``rated`` table with the ``key`` column and a ``value`` column.
    """
    return f"""
quartiled AS (
    SELECT *, {quartiles_sql("value", f"OVER (PARTITION BY {key})")} FROM rated
),
whiskered AS (
    SELECT *,
           least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)) OVER box) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)) OVER box) AS whisker_high,
           value < whisker_low OR value > whisker_high AS beyond
    FROM quartiled WINDOW box AS (PARTITION BY {key})
),
boxes AS (
    SELECT {key}, count(*) AS n, q1, median, q3, whisker_low, whisker_high,
           count(*) FILTER (beyond) AS outlier_count,
           coalesce(list_sort(list(DISTINCT value) FILTER (beyond)), []) AS outlier_values
    FROM whiskered GROUP BY ALL
)"""
