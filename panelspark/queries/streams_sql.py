"""DuckDB SQL equivalents of the final tables produced by :mod:`panelspark.queries.streams`."""

from panelspark.queries.common_sql import (
    VALID_READINGS_CTE,
    RAW_CTE,
    UPLOADED_CTE,
    sample_std_sql,
)

STREAM_UPLOAD_UPSERT = f"""
WITH {UPLOADED_CTE} SELECT seq, id, time, variable, value, upload_id, received_at FROM winners
"""

STREAM_UPLOAD_PROFILE = f"""
WITH {UPLOADED_CTE}
SELECT variable, received_at::DATE AS received_date, count(*) AS uploads,
       count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
       floor(max(epoch_us(received_at) - epoch_us(time)) / 1000000)::BIGINT AS max_delay_seconds
FROM uploaded WHERE variable IS NOT NULL GROUP BY variable, received_date
"""

STREAM_AROUSAL_VALENCE_PAIRS = f"""
WITH {UPLOADED_CTE}
SELECT a.upload_id AS arousal_upload_id, v.upload_id AS valence_upload_id, id, time,
       a.value AS arousal, v.value AS valence, greatest(a.received_at, v.received_at) AS paired_at
FROM uploaded AS a JOIN uploaded AS v USING (id, time)
WHERE a.variable = 'circumplex.arousal' AND v.variable = 'circumplex.valence'
  AND a.seq IS NOT NULL AND v.seq IS NOT NULL
"""

STREAM_DAILY_ROLLUP = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE}
SELECT id, variable, time::DATE AS obs_date, count(*) AS row_count, count(value) AS n,
       avg(value) AS mean, coalesce(sum(value), 0) AS total
FROM placed GROUP BY id, variable, obs_date
"""

STREAM_LATEST_MOOD_FEATURES = f"""
WITH {RAW_CTE}, {VALID_READINGS_CTE},
moods AS (SELECT * FROM placed WHERE variable = 'mood' AND value IS NOT NULL),
newest AS (
    SELECT id, seq, time, value AS mood, lag(value, 1) OVER series AS mood_lag_1,
           lag(value, 2) OVER series AS mood_lag_2, lag(value, 3) OVER series AS mood_lag_3
    FROM moods WINDOW series AS (PARTITION BY id ORDER BY time, seq)
    QUALIFY lead(seq) OVER series IS NULL
),
frames AS (
    SELECT id, count(*) AS n, avg(value) AS mood_5day_mean, {sample_std_sql("value")} AS mood_5day_std
    FROM moods JOIN newest USING (id)
    WHERE moods.time > newest.time - INTERVAL 120 HOUR GROUP BY id
)
SELECT id, seq, time, mood, n, mood_5day_mean, mood_5day_std, mood_lag_1, mood_lag_2, mood_lag_3
FROM newest JOIN frames USING (id)
"""
