"""DuckDB reference SQL for the queries in :mod:`panelspark.queries.features`."""

from panelspark.operators.features import NETWORK_FEATURES
from panelspark.operators.next_day import FIVE_DAY_FEATURES
from panelspark.queries.cleaning_sql import CLEANED_CTE, RHYTHM_COLUMNS
from panelspark.queries.common_sql import (
    VALID_READINGS_CTE,
    RAW_CTE,
    mood_class_sql,
    sample_std_sql,
)


def _five_day_stats_cte(table: str) -> str:
    return f"""
five_days AS (
    SELECT own.seq, count(other.value) AS n, avg(other.value) AS mean_5day,
           {sample_std_sql("other.value")} AS std_5day
    FROM {table} AS own JOIN {table} AS other USING (id, variable)
    WHERE other.time > own.time - INTERVAL 120 HOUR
      AND (other.time < own.time OR (other.time = own.time AND other.seq <= own.seq))
    GROUP BY own.seq
)"""


def _lag_lead_cte(table: str) -> str:
    return f"""
shifted AS (
    SELECT *, lag(value, 1) OVER series AS lag_1, lag(value, 2) OVER series AS lag_2,
           lag(value, 3) OVER series AS lag_3, lead(value) OVER series AS next_value
    FROM {table} WINDOW series AS (PARTITION BY id, variable ORDER BY time, seq)
)"""


# Defines the ``labelled`` CTE; requires a ``raw`` relation.
LABELLED_CTE = f"""{CLEANED_CTE},
moods AS (SELECT * FROM cleaned WHERE variable = 'mood'),
{_five_day_stats_cte("moods")}, {_lag_lead_cte("moods")},
labelled AS (
    SELECT seq, code AS id, time AS datetime,
           mean_5day AS mood_5day_mean, std_5day AS mood_5day_std,
           lag_1 AS mood_lag_1, lag_2 AS mood_lag_2, lag_3 AS mood_lag_3, {RHYTHM_COLUMNS},
           next_value AS target_mood, {mood_class_sql("next_value")} AS mood_class
    FROM shifted JOIN five_days USING (seq) JOIN codes USING (id)
    WHERE std_5day + lag_1 + lag_2 + lag_3 + next_value IS NOT NULL
)"""

# Defines the ``split`` CTE; requires ``labelled``.
SPLIT_CTE = """
split AS (
    SELECT *, count(*) OVER () * 4 // 5 AS train_rows,
           row_number() OVER (ORDER BY id, datetime, seq) AS place,
           row_number() OVER (ORDER BY datetime, id, seq) AS time_place,
           place > train_rows AS is_test, time_place > train_rows AS is_test_by_time
    FROM labelled
)"""

FEATURE_TABLE_JOB = f"WITH {RAW_CTE}, {LABELLED_CTE} SELECT * FROM labelled"

_FIVE_DAY_MEAN_COLUMNS = ", ".join(
    f"if(abs(avg({daily_col}) OVER frame) < 1e-9, 0, avg({daily_col}) OVER frame) AS {name}"
    for name, daily_col in FIVE_DAY_FEATURES.items()
)

NEXT_DAY_FEATURE_JOB = f"""
WITH {RAW_CTE}, {CLEANED_CTE},
panel AS (
    SELECT code AS id, time::DATE AS obs_date,
           avg(value) FILTER (variable = 'mood') AS mood_avg,
           avg(value) FILTER (variable = 'circumplex.arousal') AS arousal_avg,
           avg(value) FILTER (variable = 'circumplex.valence') AS valence_avg,
           avg(value) FILTER (variable = 'activity') AS activity_avg,
           coalesce(sum(value) FILTER (variable = 'screen'), 0) AS screen_total,
           coalesce(sum(value) FILTER (variable = 'call'), 0) AS call_total,
           coalesce(sum(value) FILTER (variable = 'sms'), 0) AS sms_total,
           coalesce(sum(value) FILTER (contains(variable, 'appCat')), 0) AS app_total
    FROM cleaned JOIN codes USING (id) GROUP BY code, obs_date
),
framed AS (
    SELECT id, obs_date, isodow(obs_date)::INT AS day_of_week,
           (count(*) OVER frame)::INT AS frame_days, mood_avg AS mood_today, {_FIVE_DAY_MEAN_COLUMNS}
    FROM panel
    WINDOW frame AS (PARTITION BY id ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
)
SELECT framed.*, tomorrow.mood_avg AS target_mood
FROM framed JOIN panel AS tomorrow
  ON tomorrow.id = framed.id AND tomorrow.obs_date = framed.obs_date + 1
WHERE mood_today + tomorrow.mood_avg IS NOT NULL
"""

LABELLED_TABLE_PREVIEW = f"""
WITH {RAW_CTE}, {LABELLED_CTE}
SELECT row_number() OVER (ORDER BY id, datetime, seq)::INT AS place, * FROM labelled
QUALIFY place <= 5
"""

ROLLING_FIVE_DAY_STATS = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_five_day_stats_cte("placed")} SELECT * FROM five_days
"""

LAG_LEAD_FEATURES = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}, {_lag_lead_cte("placed")}
SELECT seq, value, lag_1, lag_2, lag_3, next_value FROM shifted
"""

ORDERED_SPLIT = f"""
WITH {RAW_CTE}, {LABELLED_CTE}, {SPLIT_CTE}
SELECT seq, id, datetime, place, is_test, time_place, is_test_by_time FROM split
"""

_Z_SCORE_COLUMNS = ", ".join(
    f"""CASE WHEN max({name}) OVER () - min({name}) OVER () < 1e-9 THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z_{name}"""
    for name in NETWORK_FEATURES
)

NETWORK_INPUTS = f"""
WITH {RAW_CTE}, {LABELLED_CTE}
SELECT seq, {_Z_SCORE_COLUMNS},
       [(mood_class = 0)::INT, (mood_class = 1)::INT, (mood_class = 2)::INT] AS label
FROM labelled
"""
