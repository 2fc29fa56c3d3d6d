"""DuckDB reference SQL for the :mod:`panelspark.queries.modelling` queries that train no model."""

from panelspark.queries.common_sql import RAW_CTE, mood_class_sql
from panelspark.queries.features_sql import LABELLED_CTE, SPLIT_CTE


def _confusion_matrix_cte(group_col: str) -> str:
    return f"""
seen AS (SELECT {group_col}, actual AS class FROM judged UNION SELECT {group_col}, predicted FROM judged),
pairs AS (
    SELECT {group_col}, a.class AS actual, p.class AS predicted
    FROM seen AS a JOIN seen AS p USING ({group_col})
),
counted AS (SELECT {group_col}, actual, predicted, count(*) AS n FROM judged GROUP BY ALL),
confusion AS (
    SELECT {group_col}, actual, predicted, coalesce(n, 0) AS n
    FROM pairs LEFT JOIN counted USING ({group_col}, actual, predicted)
)"""


_SUBMITTED_SCORES_CTE = """
judged AS (
    SELECT score_id, run_name, scores,
           CASE WHEN next_rating < 4 THEN 0 WHEN next_rating <= 6 THEN 1 ELSE 2 END AS actual,
           CASE WHEN scores[1] >= scores[2] AND scores[1] >= scores[3] THEN 0
                WHEN scores[2] >= scores[3] THEN 1 ELSE 2 END AS predicted
    FROM holdout_scores
    WHERE len(scores) = 3 AND isfinite(next_rating)
      AND isfinite(scores[1]) AND isfinite(scores[2]) AND isfinite(scores[3])
)"""

LAG_BASELINE_CONFUSION = f"""
WITH {RAW_CTE}, {LABELLED_CTE}, {SPLIT_CTE},
judged AS (SELECT is_test, mood_class AS actual, {mood_class_sql("mood_lag_1")} AS predicted FROM split),
{_confusion_matrix_cte("is_test")}
SELECT * FROM confusion
"""

SCORE_CONFUSION_MATRIX = f"WITH {_SUBMITTED_SCORES_CTE}, {_confusion_matrix_cte('run_name')} SELECT * FROM confusion"

SCORE_CLASSIFICATION_REPORT = f"""
WITH {_SUBMITTED_SCORES_CTE}, {_confusion_matrix_cte("run_name")},
classes AS (
    SELECT run_name, class, sum(n) FILTER (actual = class)::BIGINT AS support,
           sum(n) FILTER (predicted = class) AS called,
           sum(n) FILTER (actual = class AND predicted = class) AS correct
    FROM seen JOIN confusion USING (run_name) GROUP BY run_name, class
),
measured AS (
    SELECT *, coalesce(correct / nullif(called, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes
)
SELECT run_name, ['Low', 'Medium', 'High'][class + 1] AS label,
       p AS label_precision, r AS label_recall, f AS f1, support
FROM measured
UNION ALL
SELECT run_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM measured GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM measured GROUP BY run_name
UNION ALL
SELECT run_name, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
       sum(correct) / sum(support), sum(support)::BIGINT
FROM measured GROUP BY run_name
"""

SCORE_HOLDOUT_LOSS = f"""
WITH {_SUBMITTED_SCORES_CTE}
SELECT run_name, count(actual) AS n, count(*) - count(actual) AS skipped,
       avg(-ln(least(greatest(judged.scores[actual + 1], 1e-7), 1 - 1e-7)))
           FILTER (actual IS NOT NULL) AS log_loss,
       avg((actual = predicted)::INT) AS accuracy
FROM holdout_scores LEFT JOIN judged USING (score_id, run_name)
GROUP BY run_name
"""
