"""DuckDB SQL reference implementations of :mod:`panelspark.queries.cleaning`."""

from panelspark.queries.common_sql import (
    VALID_READINGS_CTE,
    RAW_CTE,
    quartiles_sql,
    sample_std_sql,
)
from panelspark.study import STUDY_VARIABLES

_RATINGS_PREDICATE = "variable IN ('mood', 'circumplex.arousal', 'circumplex.valence')"

_DISTANCE_EXPR = " + ".join(
    f"({field}(asker.time) - {field}(donor.time)) ** 2"
    for field in ("month", "day", "hour", "minute", "second")
)

RHYTHM_COLUMNS = """
    isodow(time)::INT AS day_of_week,
    CASE WHEN hour(time) BETWEEN 6 AND 11 THEN 1 WHEN hour(time) BETWEEN 12 AND 17 THEN 2
         WHEN hour(time) >= 18 THEN 3 ELSE 4 END AS time_of_day,
    (isodow(time) >= 6)::INT AS is_weekend"""

_CALENDAR_COLUMNS = f"""
    month(time)::INT AS month, day(time)::INT AS day, hour(time)::INT AS hour,
    minute(time)::INT AS minute, second(time)::INT AS second, time AS datetime, {RHYTHM_COLUMNS}"""

_CODES_CTE = """
codes AS (
    SELECT id, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq)) AS code
    FROM raw WHERE id IS NOT NULL GROUP BY id
)"""

_IMPUTED_CTE = f"""
donations AS (
    SELECT asker.seq, donor.value,
           row_number() OVER (PARTITION BY asker.seq ORDER BY {_DISTANCE_EXPR}, donor.seq) AS nearness
    FROM placed AS asker JOIN placed AS donor USING (id, variable)
    WHERE asker.value IS NULL AND donor.value IS NOT NULL
),
fills AS (
    SELECT seq, sum(value ORDER BY nearness) / count(*) AS fill, count(*) AS donors
    FROM donations WHERE nearness <= 10 GROUP BY seq
),
filled AS (
    SELECT seq, id, time, variable, coalesce(value, fill) AS value,
           value IS NULL AS was_missing, coalesce(donors, 0)::INT AS donors
    FROM placed LEFT JOIN fills USING (seq)
)"""


def _rolling_frames_cte(table: str) -> str:
    return f"""
sized AS (
    SELECT *, greatest(5, count(*) OVER (PARTITION BY id, variable) // 10) AS frame_rows
    FROM {table}
),
frames AS (
    SELECT *, count(value) OVER recent AS n, {quartiles_sql("value", "OVER recent")},
           coalesce(abs(value - median) - 1.5 * (q3 - q1) > 1e-9, false) AS repaired
    FROM sized
    WINDOW recent AS (
        PARTITION BY id, variable ORDER BY time, seq
        ROWS BETWEEN frame_rows - 1 PRECEDING AND CURRENT ROW
    )
)"""


def _outlier_fences_cte(table: str) -> str:
    return f"""
boxed AS (SELECT *, {quartiles_sql("value", "OVER (PARTITION BY id, variable)")} FROM {table}),
fenced AS (
    SELECT *, CASE WHEN q3 - q1 < 1e-9 THEN 1 ELSE 2.5 * (q3 - q1) END AS margin,
           q1 - margin AS fence_low, q3 + margin AS fence_high,
           coalesce(fence_low - value > 1e-9 OR value - fence_high > 1e-9, false) AS repaired
    FROM boxed
)"""


# Requires a ``raw`` table and defines the ``codes`` and ``cleaned`` CTEs.
CLEANED_CTE = f"""{VALID_READINGS_CTE}, {_CODES_CTE}, {_IMPUTED_CTE},
kinds AS (
    SELECT variable,
           count(DISTINCT value) < 10 OR 20 * count(DISTINCT value) < count(*) AS is_discrete
    FROM filled GROUP BY variable
),
discrete AS (SELECT * FROM filled JOIN kinds USING (variable) WHERE is_discrete),
continuous AS (SELECT * FROM filled JOIN kinds USING (variable) WHERE NOT is_discrete),
{_outlier_fences_cte("discrete")}, {_rolling_frames_cte("continuous")},
cleaned AS (
    SELECT seq, id, time, variable, is_discrete, repaired,
           CASE WHEN repaired THEN median ELSE value END AS value
    FROM (FROM fenced UNION ALL BY NAME FROM frames)
)"""

_FLAG_COLUMNS = ", ".join(
    f"variable = '{name}' AS variable_{name.replace('.', '_')}"
    for name in STUDY_VARIABLES
)

CLEANING_JOB = f"""
WITH {RAW_CTE}, {CLEANED_CTE}
SELECT seq, value, code AS id, {_CALENDAR_COLUMNS}, {_FLAG_COLUMNS} FROM cleaned JOIN codes USING (id)
"""

INDICATOR_TABLE_ALL_VARIABLES = f"""
WITH {RAW_CTE}, {CLEANED_CTE},
levels AS (
    SELECT variable, row_number() OVER (ORDER BY variable)::INT AS flag_place,
           count(*) OVER () AS n_levels,
           variable NOT IN {STUDY_VARIABLES}
           AND (contains(variable, '#') OR count(*) OVER (PARTITION BY lower(variable)) > 1)
           AS ambiguous
    FROM (SELECT DISTINCT variable FROM placed)
)
SELECT seq, value, code AS id, {_CALENDAR_COLUMNS}, flag_place,
       'variable_' || variable || if(ambiguous, '#' || flag_place, '') AS flag_name,
       [place = flag_place FOR place IN generate_series(1, n_levels)] AS flags
FROM cleaned JOIN codes USING (id) JOIN levels USING (variable)
"""

PARTICIPANT_CODES = f"WITH {RAW_CTE}, {_CODES_CTE} SELECT * FROM codes"

CALENDAR_STAGE = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_CODES_CTE}
SELECT seq, variable, value, code AS id, {_CALENDAR_COLUMNS} FROM placed JOIN codes USING (id)
"""

SORTED_OBSERVATIONS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_CODES_CTE}
SELECT seq, code,
       row_number() OVER (ORDER BY time, seq) AS time_place,
       row_number() OVER (ORDER BY code, time, seq) AS participant_place,
       row_number() OVER (ORDER BY code, variable, seq) AS stage_place
FROM placed JOIN codes USING (id)
"""

KNN_IMPUTE = f"WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_IMPUTED_CTE} SELECT * EXCLUDE (time) FROM filled"

KNN_NEIGHBOUR_COUNT_SEARCH = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
rated AS (SELECT * FROM placed WHERE {_RATINGS_PREDICATE} AND value IS NOT NULL),
ranked AS (
    SELECT variable, asker.seq, asker.value AS truth, donor.value,
           row_number() OVER (PARTITION BY asker.seq ORDER BY {_DISTANCE_EXPR}, donor.seq) AS nearness
    FROM rated AS asker JOIN rated AS donor USING (id, variable)
    WHERE asker.seq <> donor.seq
    QUALIFY nearness <= 20
),
misses AS (
    SELECT variable, k, avg(value) - truth AS miss
    FROM ranked JOIN (VALUES (1), (3), (5), (10), (20)) AS tried(k) ON nearness <= k
    GROUP BY variable, k, seq, truth
),
scores AS (
    SELECT variable, k, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM misses GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY variable ORDER BY round(rmse, 9), k) = 1 AS is_best
FROM scores
"""

REPAIR_OUTLIERS = f"""
WITH {RAW_CTE}, {CLEANED_CTE} SELECT seq, id, variable, is_discrete, value, repaired FROM cleaned
"""

REPAIR_RATING_OUTLIERS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, rated AS (SELECT * FROM placed WHERE {_RATINGS_PREDICATE}), {_outlier_fences_cte("rated")}
SELECT seq, id, variable, value AS original, fence_low, fence_high,
       CASE WHEN repaired THEN median ELSE value END AS value, repaired
FROM fenced
"""

REPAIR_DURATION_OUTLIERS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
durations AS (SELECT * FROM placed WHERE variable = 'screen' OR contains(variable, 'appCat')),
{_rolling_frames_cte("durations")}
SELECT seq, id, variable, value AS original,
       CASE WHEN repaired THEN median ELSE value END AS value, repaired
FROM frames
"""

SERIES_QUARTILES = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}
SELECT id, variable, count(*) AS row_count, count(value) AS n,
       greatest(5, count(*) // 10) AS frame_rows, {quartiles_sql("value")}
FROM placed GROUP BY id, variable
"""

ROLLING_QUARTILES = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_rolling_frames_cte("placed")},
overall AS (
    SELECT variable, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
    FROM placed GROUP BY variable
)
SELECT seq, frame_rows, n, q1, median, q3,
       CASE WHEN coalesce(q3 - q1, spread) < 1e-9 THEN 0 ELSE coalesce(q3 - q1, spread) END AS iqr
FROM frames JOIN overall USING (variable)
"""

CLEANING_IMPACT_REPORT = f"""
WITH {RAW_CTE}, {CLEANED_CTE}
SELECT later.variable, is_discrete, count(*) AS row_count,
       count(*) FILTER (earlier.value IS NULL AND later.value IS NOT NULL) AS filled,
       count(*) FILTER (later.value IS NULL) AS unfilled,
       count(*) FILTER (later.repaired) AS repaired,
       avg(earlier.value) AS mean_before, avg(later.value) AS mean_after,
       {sample_std_sql("earlier.value")} AS std_before, {sample_std_sql("later.value")} AS std_after,
       min(earlier.value) AS min_before, min(later.value) AS min_after,
       max(earlier.value) AS max_before, max(later.value) AS max_after
FROM cleaned AS later JOIN placed AS earlier USING (seq)
GROUP BY later.variable, is_discrete
"""

CLEANED_COLUMN_CORRELATIONS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_CODES_CTE}, {_IMPUTED_CTE},
wide AS (SELECT seq, value, code AS id, {_CALENDAR_COLUMNS} FROM filled JOIN codes USING (id)),
cells AS (
    SELECT * FROM (SELECT seq, COLUMNS(* EXCLUDE (seq, datetime))::DOUBLE FROM wide)
    UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (seq))))
),
met AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.number + b.number) AS n,
           corr(a.number, b.number) AS r
    FROM cells AS a JOIN cells AS b USING (seq) GROUP BY a.name, b.name
),
names AS (
    SELECT unnest(['value', 'id', 'month', 'day', 'hour', 'minute', 'second', 'day_of_week',
                   'time_of_day', 'is_weekend']) AS name
),
pairs AS (SELECT a.name AS column_a, b.name AS column_b FROM names AS a, names AS b)
SELECT column_a, column_b, coalesce(n, 0) AS n, CASE WHEN isfinite(r) THEN r END AS r
FROM pairs LEFT JOIN met USING (column_a, column_b)
"""
