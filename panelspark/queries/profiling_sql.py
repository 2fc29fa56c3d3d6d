"""DuckDB reference SQL for the exact queries in :mod:`panelspark.queries.profiling`."""

from panelspark.queries.common_sql import (
    VALID_READINGS_CTE,
    RAW_CTE,
    box_plots_cte,
    quartiles_sql,
    sample_std_sql,
)


def _format_number_sql(expr: str, decimals: int) -> str:
    scale = 10**decimals
    scaled_expr = f"sign({expr}) * floor((abs({expr}) + 1e-9) * {scale} + 0.5)"
    return f"(({scaled_expr}) / {scale})::DECIMAL(38, {decimals})::VARCHAR"


def _format_timestamp_sql(expr: str) -> str:
    return f"replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


PROFILE_REPORT_JOB = f"""
WITH {RAW_CTE},
figures AS (
    SELECT variable, min(seq) AS first_seq, count(value) AS records,
           100 * (count(*) - count(value)) / count(*) AS gaps,
           count(DISTINCT value) AS unique_values, unique_values > 10 AS continuous,
           min(value) AS low, max(value) AS high, avg(value) AS average,
           quantile_cont(value, 0.5) AS middle, stddev_samp(value) AS spread
    FROM raw WHERE variable IS NOT NULL GROUP BY variable
),
modes AS (
    SELECT variable, value AS commonest FROM raw WHERE value IS NOT NULL GROUP BY variable, value
    QUALIFY row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value) = 1
)
SELECT variable, row_number() OVER (ORDER BY first_seq)::INT AS place,
       if(continuous, 'Continuous', 'Categorical') AS kind, records,
       {_format_number_sql("gaps", 1)} AS missing_pct,
       if(continuous, low, NULL) AS min_value, if(continuous, high, NULL) AS max_value,
       if(continuous, {_format_number_sql("average", 2)}, '-') AS mean,
       if(continuous, {_format_number_sql("middle", 2)}, '-') AS median,
       if(continuous, {_format_number_sql("spread", 2)}, '-') AS std_dev,
       unique_values, if(continuous, NULL, commonest) AS most_frequent
FROM figures LEFT JOIN modes USING (variable)
"""

DATASET_OVERVIEW_REPORT = f"""
WITH {RAW_CTE},
figures AS (
    SELECT count(*) AS records, count(DISTINCT id) AS ids, min(time) AS earliest,
           max(time) AS latest, count(DISTINCT variable) AS variables,
           count(*) - count(value) AS gaps, count(DISTINCT time::DATE) AS dates
    FROM raw
)
SELECT unnest(['Total Records', 'Unique Patients', 'Time Range Start', 'Time Range End',
               'Total Variables', 'Total Missing Values', 'Missing Percentage', 'Recording Days',
               'Avg Records per Day']) AS metric,
       unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS place,
       unnest([records::VARCHAR, ids::VARCHAR, {_format_timestamp_sql("earliest")}, {_format_timestamp_sql("latest")},
               variables::VARCHAR, gaps::VARCHAR,
               {_format_number_sql("100 * gaps / nullif(records, 0)", 1)} || '%', dates::VARCHAR,
               {_format_number_sql("records / nullif(dates, 0)", 1)}]) AS value
FROM figures
"""

HEAD_ROWS = f"""
WITH {RAW_CTE} SELECT row_number() OVER (ORDER BY seq)::INT AS place, * FROM raw QUALIFY place <= 5
"""

COLUMN_COMPLETENESS = f"""
WITH {RAW_CTE},
counted AS (
    SELECT unnest(['seq', 'id', 'time', 'variable', 'value']) AS column_name,
           unnest([1, 2, 3, 4, 5]) AS place,
           unnest(['bigint', 'string', 'timestamp_ntz', 'string', 'double']) AS data_type,
           count(*) AS row_count,
           unnest([count(seq), count(id), count(time), count(variable), count(value)])
               AS non_missing
    FROM raw
)
SELECT *, row_count - non_missing AS missing FROM counted
"""

MISSING_BY_PARTICIPANT = f"""
WITH {RAW_CTE}
SELECT id, count(*) AS missing FROM raw WHERE id IS NOT NULL AND value IS NULL GROUP BY id
"""

DESCRIBE_NUMERIC = f"WITH {RAW_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev,
           min(x) AS min_value, {quartiles_sql("x")}, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM raw)""" for name in ("seq", "value"))

_EXTENT_COLUMNS = """
    count(*) AS row_count, count(DISTINCT raw.id) AS participants,
    count(DISTINCT variable) AS variables, count(DISTINCT time::DATE) AS dates,
    min(time) AS start_time, max(time) AS end_time,
    ((epoch_us(max(time)) - epoch_us(min(time))) // 86400000000)::INT AS whole_days"""

RECORDING_EXTENT = f"""
WITH {RAW_CTE}
SELECT 'study' AS scope, '' AS id, {_EXTENT_COLUMNS} FROM raw
UNION ALL
SELECT 'participant', id, {_EXTENT_COLUMNS} FROM raw WHERE id IS NOT NULL GROUP BY id
"""

VARIABLE_COVERAGE_CHECK = """
WITH names AS (SELECT variable FROM variable_catalog UNION SELECT variable FROM observations)
SELECT variable,
       CASE WHEN variable NOT IN (SELECT variable FROM variable_catalog) THEN 'unlisted'
            WHEN count(seq) = 0 THEN 'absent' ELSE 'present' END AS status,
       count(seq) AS row_count
FROM names LEFT JOIN observations USING (variable)
WHERE variable IS NOT NULL GROUP BY variable
"""

VALUE_RANGE_AUDIT = f"""
WITH {RAW_CTE},
judged AS (
    SELECT variable, id, value, value < scale_low AND NOT isnan(scale_low) AS too_low,
           value > scale_high AND NOT isnan(scale_high) AS too_high
    FROM variable_catalog LEFT JOIN raw USING (variable)
)
SELECT variable, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (too_low) AS below, count(*) FILTER (too_high) AS above,
       count(DISTINCT id) FILTER (too_low OR too_high) AS participants_affected
FROM judged GROUP BY variable
"""

DUPLICATE_CELL_AUDIT = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}
SELECT id, time, variable, count(*) AS row_count, min(seq) AS first_seq,
       count(DISTINCT value) + (count(value) < count(*))::INT AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM placed GROUP BY id, time, variable HAVING count(*) > 1
"""

VARIABLE_INVENTORY = f"""
WITH {RAW_CTE}
SELECT variable, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq))::INT AS place,
       count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, variable)::INT AS size_rank,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM raw WHERE variable IS NOT NULL GROUP BY variable
"""

VARIABLE_MOMENTS = f"""
WITH {RAW_CTE}
SELECT variable, if(count(DISTINCT value) > 10, 'Continuous', 'Categorical') AS kind,
       count(value) AS n, avg(value) AS mean, {sample_std_sql("value")} AS std_dev,
       CASE WHEN n < 3 THEN NULL WHEN std_dev = 0 THEN 0 ELSE skewness(value) END AS skewness
FROM raw WHERE variable IS NOT NULL GROUP BY variable
"""

VARIABLE_OUTLYING_VALUES = f"""
WITH {RAW_CTE},
rated AS (SELECT variable, value FROM raw WHERE variable IS NOT NULL AND value IS NOT NULL),
{box_plots_cte("variable")}
SELECT variable, value, if(value < whisker_low, 'low', 'high') AS side, count(*) AS n
FROM whiskered WHERE beyond GROUP BY ALL
"""

VARIABLE_ROBUST_STATS = f"""
WITH {RAW_CTE},
figures AS (
    SELECT variable, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
           {quartiles_sql("value")}, min(value) AS min_value, max(value) AS max_value
    FROM raw WHERE variable IS NOT NULL GROUP BY variable
)
SELECT variable, row_count, distinct_values, median, if(q3 - q1 < 1e-9, 0, q3 - q1) AS iqr,
       min_value, max_value, distinct_values < 10 OR 20 * distinct_values < row_count AS is_discrete
FROM figures
"""

VALUE_FREQUENCIES = f"""
WITH {RAW_CTE}
SELECT variable, row_number() OVER (PARTITION BY variable ORDER BY value) AS place, value,
       count(*) AS n,
       row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value) = 1 AS is_mode
FROM raw WHERE variable IS NOT NULL AND value IS NOT NULL GROUP BY variable, value
"""

DISTRIBUTION_PROFILE = f"""
WITH {RAW_CTE},
observed AS (SELECT variable, value FROM raw WHERE variable IS NOT NULL AND value IS NOT NULL),
ranges AS (
    SELECT variable, min(value) AS low, max(value) - min(value) AS width,
           skewness(value) AS skewness
    FROM observed GROUP BY variable HAVING count(DISTINCT value) > 10
),
binned AS (
    SELECT variable, least(19, floor(20 * (value - low) / width + 1e-9)) AS bin, count(*) AS n
    FROM observed JOIN ranges USING (variable) GROUP BY ALL
)
SELECT variable, bin::INT AS bin, 'Continuous' AS kind, low + bin * width / 20 AS lo,
       low + (bin + 1) * width / 20 AS hi, coalesce(n, 0) AS n, skewness
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN binned USING (variable, bin)
UNION ALL
SELECT variable, row_number() OVER (PARTITION BY variable ORDER BY value)::INT - 1, 'Categorical',
       value, value, count(*), NULL
FROM observed ANTI JOIN ranges USING (variable) GROUP BY variable, value
"""

MOOD_BOX_BY_WEEKDAY = f"""
WITH {RAW_CTE},
rated AS (
    SELECT isodow(time)::INT AS day_of_week, dayname(time) AS day_name, value FROM raw
    WHERE variable = 'mood' AND time IS NOT NULL AND value IS NOT NULL
),
{box_plots_cte("day_of_week, day_name")}
SELECT * FROM boxes
"""

VARIABLE_CORRELATIONS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
continuous AS (
    SELECT variable FROM raw WHERE variable IS NOT NULL
    GROUP BY variable HAVING count(DISTINCT value) > 10
),
cells AS (
    SELECT id, time, variable, max(value) AS value FROM placed
    GROUP BY id, time, variable HAVING count(*) = 1 AND count(placed.value) = 1
),
met AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS r
    FROM cells AS a JOIN cells AS b USING (id, time) GROUP BY a.variable, b.variable
),
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b
    FROM continuous AS a JOIN continuous AS b ON a.variable > b.variable
)
SELECT variable_a, variable_b, coalesce(n, 0) AS n, r
FROM pairs LEFT JOIN met USING (variable_a, variable_b)
"""
