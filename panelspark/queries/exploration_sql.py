"""DuckDB reference SQL for the exact queries in :mod:`panelspark.queries.exploration`."""

from panelspark.queries.common_sql import (
    VALID_READINGS_CTE,
    RAW_CTE,
    box_plots_cte,
    mood_class_sql,
)
from panelspark.study import APP_CATEGORIES, SENSOR_VARIABLES

_TIMED_CTE = f"{RAW_CTE}, timed AS (SELECT * FROM raw WHERE time IS NOT NULL AND variable IS NOT NULL)"

_WEEK_CTE = """
week AS (
    SELECT isodow(day)::INT AS day_of_week, dayname(day) AS day_name
    FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) AS days(day)
)"""

EXPLORATION_REPORT_JOB = f"""
WITH {_TIMED_CTE}, {_WEEK_CTE}, moods AS (SELECT * FROM timed WHERE variable = 'mood')
SELECT 'weekday_mood' AS chart, day_name AS label, count(value) AS n, avg(value) AS amount
FROM week LEFT JOIN moods ON isodow(time) = day_of_week GROUP BY day_name
UNION ALL
SELECT 'week_mood', weekofyear(time)::VARCHAR, count(value), avg(value) FROM moods GROUP BY ALL
UNION ALL
SELECT 'hour_mood', hour(time)::VARCHAR, count(value), avg(value) FROM moods GROUP BY ALL
UNION ALL
SELECT 'daily_' || variable, time::DATE::VARCHAR, count(value), avg(value) FROM timed
WHERE variable IN ('mood', 'activity', 'screen') GROUP BY ALL
UNION ALL
SELECT 'app_total', variable, count(value), coalesce(sum(value), 0) FROM raw
WHERE contains(variable, 'appCat') GROUP BY variable
"""

DAILY_VARIABLE_ROLLUP = f"""
WITH {_TIMED_CTE}
SELECT variable, time::DATE AS obs_date, count(*) AS row_count, count(value) AS n,
       avg(value) AS mean, coalesce(sum(value), 0) AS total
FROM timed GROUP BY variable, obs_date
"""

WEEKDAY_MEANS = f"""
WITH {_TIMED_CTE}, {_WEEK_CTE},
wanted AS (SELECT * FROM (SELECT DISTINCT variable FROM timed), week),
dated AS (SELECT variable, isodow(time)::INT AS day_of_week, value FROM timed)
SELECT variable, day_of_week, day_of_week - 1 AS day_index, day_name,
       count(value) AS n, avg(value) AS mean
FROM wanted LEFT JOIN dated USING (variable, day_of_week)
GROUP BY variable, day_of_week, day_name
"""

ISO_WEEK_MEANS = f"""
WITH {_TIMED_CTE},
weeks AS (
    SELECT variable, isoyear(time)::INT AS iso_year, weekofyear(time)::INT AS iso_week, value
    FROM timed
),
merged AS (SELECT variable, iso_week, avg(value) AS merged_mean FROM weeks GROUP BY ALL)
SELECT variable, iso_year, iso_week, count(value) AS n, avg(value) AS mean, merged_mean
FROM weeks JOIN merged USING (variable, iso_week) GROUP BY ALL
"""

HOURLY_MEANS = f"""
WITH {_TIMED_CTE}
SELECT variable, hour(time)::INT AS hour, count(value) AS n, avg(value) AS mean
FROM timed GROUP BY ALL
"""

DAILY_USAGE_ALL_CATEGORIES = f"""
WITH {_TIMED_CTE},
days AS (
    SELECT time::DATE AS obs_date, coalesce(avg(value), 0) AS mood_avg
    FROM timed WHERE variable = 'mood' GROUP BY obs_date
),
apps AS (SELECT DISTINCT variable FROM raw WHERE contains(variable, 'appCat')),
used AS (SELECT time::DATE AS obs_date, variable, sum(value) AS total FROM timed GROUP BY ALL)
SELECT obs_date, variable, replace(variable, 'appCat.', '') AS category,
       coalesce(total, 0) AS total, mood_avg
FROM days CROSS JOIN apps LEFT JOIN used USING (obs_date, variable)
"""

APP_CATEGORY_TOTALS = f"""
WITH {RAW_CTE},
totals AS (
    SELECT variable, replace(variable, 'appCat.', '') AS category, coalesce(sum(value), 0) AS total
    FROM raw WHERE contains(variable, 'appCat') GROUP BY variable
)
SELECT *, row_number() OVER (ORDER BY round(total, 6) DESC, variable)::INT AS place FROM totals
"""

TOP_REPORTER_SERIES = f"""
WITH {RAW_CTE},
moods AS (SELECT * FROM raw WHERE variable = 'mood' AND id IS NOT NULL),
ranked AS (
    SELECT id, row_number() OVER (ORDER BY count(*) DESC, id)::INT AS reporter_rank
    FROM moods GROUP BY id
)
SELECT seq, id, reporter_rank,
       row_number() OVER (PARTITION BY id ORDER BY time NULLS LAST, seq) AS place, time, value
FROM moods JOIN ranked USING (id) WHERE reporter_rank <= 5
"""

PARTICIPANT_DAY_PANEL = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}
SELECT id, time::DATE AS obs_date, count(*) AS row_count,
       avg(value) FILTER (variable = 'mood') AS mood_avg,
       avg(value) FILTER (variable = 'circumplex.arousal') AS arousal_avg,
       avg(value) FILTER (variable = 'circumplex.valence') AS valence_avg,
       avg(value) FILTER (variable = 'activity') AS activity_avg,
       coalesce(sum(value) FILTER (variable = 'screen'), 0) AS screen_total,
       coalesce(sum(value) FILTER (variable = 'call'), 0) AS call_total,
       coalesce(sum(value) FILTER (variable = 'sms'), 0) AS sms_total,
       coalesce(sum(value) FILTER (contains(variable, 'appCat')), 0) AS app_total
FROM placed GROUP BY id, obs_date
"""

MOOD_HISTOGRAM = f"""
WITH {RAW_CTE},
moods AS (SELECT value FROM raw WHERE variable = 'mood' AND value IS NOT NULL),
bounds AS (
    SELECT if(min(value) = max(value), min(value) - 0.5, min(value)) AS low,
           if(min(value) = max(value), 1, max(value) - min(value)) AS width
    FROM moods HAVING count(*) > 0
),
binned AS (
    SELECT least(9, floor(10 * (value - low) / width + 1e-9)) AS bin, count(*) AS n
    FROM moods, bounds GROUP BY ALL
)
SELECT bin::INT AS bin, low + bin * width / 10 AS lo, low + (bin + 1) * width / 10 AS hi,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10)) AS bin FROM bounds) LEFT JOIN binned USING (bin)
"""

MOOD_BOX_BY_PARTICIPANT = f"""
WITH {RAW_CTE},
rated AS (
    SELECT id, value FROM raw WHERE variable = 'mood' AND id IS NOT NULL AND value IS NOT NULL
),
{box_plots_cte("id")}
SELECT * FROM boxes
"""

MOOD_RATING_COMPLIANCE = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
moods AS (SELECT id, time, time::DATE AS day, value FROM placed WHERE variable = 'mood'),
marks AS (
    SELECT id, day FROM moods WHERE value IS NOT NULL
    UNION SELECT id, unnest([min(day) - 1, max(day) + 1]) FROM moods GROUP BY id
),
gaps AS (SELECT id, day - lag(day) OVER (PARTITION BY id ORDER BY day) - 1 AS silence FROM marks)
SELECT id, count(DISTINCT time) AS prompts,
       count(DISTINCT time) FILTER (value IS NOT NULL) AS answers,
       min(day) FILTER (value IS NOT NULL) AS first_answer,
       max(day) FILTER (value IS NOT NULL) AS last_answer,
       count(DISTINCT day) FILTER (value IS NOT NULL) AS days_answered,
       days_answered / (max(day) - min(day) + 1) AS day_coverage,
       (SELECT max(silence)::INT FROM gaps WHERE gaps.id = moods.id) AS longest_silence_days
FROM moods GROUP BY id
"""

MOOD_CHANGE_BY_HORIZON = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
steps AS (
    SELECT value, lead(value) OVER series AS following,
           (epoch_us(lead(time) OVER series) - epoch_us(time)) // 3600000000 AS hours
    FROM placed WHERE variable = 'mood' AND value IS NOT NULL
    WINDOW series AS (PARTITION BY id ORDER BY time, seq)
)
SELECT list_max([edge FOR edge IN [0, 1, 3, 6, 12, 24, 120] IF edge <= hours]) AS from_hours,
       count(*) AS n, avg(abs(following - value)) AS mean_abs_change,
       avg(({mood_class_sql("value")} = {mood_class_sql("following")})::INT) AS same_class_share
FROM steps WHERE following IS NOT NULL GROUP BY from_hours
"""

_CATEGORY_TOTAL_COLUMNS = ", ".join(
    f"coalesce(sum(value) FILTER (variable = 'appCat.{name}'), 0) AS {name}"
    for name in APP_CATEGORIES
)

DAILY_USAGE_MATRIX = f"""
WITH {_TIMED_CTE}
SELECT time::DATE AS obs_date, {_CATEGORY_TOTAL_COLUMNS},
       coalesce(avg(value) FILTER (variable = 'mood'), 0) AS mood_avg
FROM timed GROUP BY obs_date HAVING bool_or(variable = 'mood')
"""

_SENSOR_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (variable = '{name}') AS {name.replace('.', '_')}"
    for name in SENSOR_VARIABLES
)

WIDE_READINGS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
single AS (
    SELECT * FROM placed WHERE variable IN {SENSOR_VARIABLES}
    QUALIFY count(*) OVER (PARTITION BY id, time, variable) = 1
)
SELECT id, time, {_SENSOR_PIVOT_COLUMNS} FROM single GROUP BY id, time
"""

_PAIRS_CTE = f"""{RAW_CTE},
pairs AS (
    SELECT a.seq AS arousal_seq, v.seq AS valence_seq, a.id, a.time,
           a.value AS arousal, v.value AS valence
    FROM raw AS a JOIN raw AS v
      ON a.id IS NOT DISTINCT FROM v.id AND a.time IS NOT DISTINCT FROM v.time
    WHERE a.variable = 'circumplex.arousal' AND v.variable = 'circumplex.valence'
)"""

AROUSAL_VALENCE_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

CIRCUMPLEX_HEXBIN = f"""
WITH {_PAIRS_CTE},
points AS (SELECT valence AS x, arousal AS y FROM pairs WHERE valence + arousal IS NOT NULL),
ends AS (
    SELECT if(min(x) = max(x), 0.1, 0) AS x_margin, if(min(y) = max(y), 0.1, 0) AS y_margin,
           min(x) - x_margin AS x_low, max(x) + x_margin AS x_high,
           min(y) - y_margin AS y_low, max(y) + y_margin AS y_high
    FROM points
),
axes AS (
    SELECT x_low - 1e-9 * (x_high - x_low) AS x_start,
           x_high + 1e-9 * (x_high - x_low) - x_start AS x_width,
           y_low AS y_start, y_high - y_low AS y_width
    FROM ends
),
scaled AS (
    SELECT (x - x_start) / x_width * 15 AS u, (y - y_start) / y_width * 8 AS w,
           round_even(round(u, 12), 0) AS u1, round_even(round(w, 12), 0) AS w1,
           floor(u) + 0.5 AS u2, floor(w) + 0.5 AS w2,
           (u - u1) ** 2 + 3 * (w - w1) ** 2 < (u - u2) ** 2 + 3 * (w - w2) ** 2 AS nearer
    FROM points, axes
),
counted AS (
    SELECT (2 * if(nearer, u1, u2))::INT AS hex_x, (2 * if(nearer, w1, w2))::INT AS hex_y,
           count(*) AS n
    FROM scaled GROUP BY ALL
)
SELECT hex_x, hex_y, x_start + hex_x / 30 * x_width AS valence,
       y_start + hex_y / 16 * y_width AS arousal, n
FROM counted, axes
"""

DAILY_MOOD_REGRESSION = f"""
WITH {_TIMED_CTE},
daily AS (SELECT variable, time::DATE AS obs_date, avg(value) AS mean FROM timed GROUP BY ALL),
points AS (
    SELECT p.variable AS predictor, obs_date, p.mean AS x, m.mean AS mood_avg
    FROM daily AS p JOIN daily AS m USING (obs_date)
    WHERE p.variable IN ('activity', 'screen') AND m.variable = 'mood'
),
lines AS (
    SELECT predictor, count(*) AS n, max(x) - min(x) >= 1e-9 AS spread,
           if(spread, regr_slope(mood_avg, x), NULL) AS slope,
           if(spread, regr_intercept(mood_avg, x), NULL) AS intercept
    FROM points WHERE x + mood_avg IS NOT NULL GROUP BY predictor
)
SELECT points.*, coalesce(n, 0) AS n, slope, intercept, intercept + slope * x AS fitted
FROM points LEFT JOIN lines USING (predictor)
"""

PARTICIPANT_MOOD_REGRESSIONS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
daily AS (
    SELECT id, variable, time::DATE AS obs_date, avg(value) AS mean
    FROM placed WHERE value IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT id, p.variable AS predictor, count(*) AS n,
           max(p.mean) - min(p.mean) >= 1e-9 AS spread, max(m.mean) - min(m.mean) < 1e-9 AS flat,
           if(spread, if(flat, 0, regr_slope(m.mean, p.mean)), NULL) AS b,
           if(spread, if(flat, avg(m.mean), regr_intercept(m.mean, p.mean)), NULL) AS a,
           if(spread AND NOT flat, corr(m.mean, p.mean), NULL) AS c
    FROM daily AS p JOIN daily AS m USING (id, obs_date)
    WHERE p.variable IN ('activity', 'screen') AND m.variable = 'mood'
    GROUP BY id, p.variable
)
SELECT id, predictor, n, if(abs(b) < 1e-12, 0, b) AS slope, if(abs(a) < 1e-12, 0, a) AS intercept,
       if(abs(c) < 1e-12, 0, c) AS r
FROM lines
"""

USAGE_MOOD_CORRELATIONS = f"""
WITH {_TIMED_CTE},
names AS (SELECT variable FROM raw WHERE contains(variable, 'appCat') UNION SELECT 'mood'),
daily AS (
    SELECT variable, time::DATE AS obs_date, if(variable = 'mood', avg(value), sum(value)) AS amount
    FROM timed GROUP BY variable, obs_date
),
wanted AS (SELECT * FROM names, (SELECT obs_date FROM daily WHERE variable = 'mood')),
series AS (
    SELECT variable, obs_date, coalesce(amount, 0) AS x
    FROM wanted LEFT JOIN daily USING (variable, obs_date)
),
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b
    FROM names AS a JOIN names AS b ON a.variable > b.variable
)
SELECT variable_a, variable_b, count(a.x) AS n,
       CASE WHEN max(a.x) - min(a.x) >= 1e-9 AND max(b.x) - min(b.x) >= 1e-9
            THEN corr(a.x, b.x) END AS r
FROM pairs
LEFT JOIN series AS a ON a.variable = variable_a
LEFT JOIN series AS b ON b.variable = variable_b AND b.obs_date = a.obs_date
GROUP BY variable_a, variable_b
"""
