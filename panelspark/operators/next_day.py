"""Daily features for forecasting the next day's mean mood."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_date

from panelspark.functions.calendar import day_of_week
from panelspark.functions.values import snap_to_zero
from panelspark.operators.selection import filter_complete_rows

_AVERAGE_COLUMNS = ("mood_avg", "arousal_avg", "valence_avg", "activity_avg")
_TOTAL_COLUMNS = ("screen_total", "call_total", "sms_total", "app_total")

# Maps each five-day rolling mean to its source column in the daily panel.
FIVE_DAY_FEATURES = {
    f"{name}_5day": name for name in (*_AVERAGE_COLUMNS, *_TOTAL_COLUMNS)
}
USAGE_FEATURES = tuple(f"{name}_5day" for name in _TOTAL_COLUMNS)


def build_next_day_features(panel: DataFrame) -> DataFrame:
    """Build features for each participant-day with a mood rating on both that date and the next.

    ``panel`` is the output of ``build_participant_day_panel``. ``target_mood`` is the next date's
    mean mood. The five-day means cover the current date and the four before it; ``frame_days``
    counts the panel rows in that range. A participant has at most one row per date, so window
    partitions are bounded by the number of dates.
    """
    window = Window.partitionBy("id").orderBy(unix_date("obs_date"))
    five_day_window = window.rangeBetween(-4, 0)
    next_day_window = window.rangeBetween(1, 1)
    features = panel.select(
        "id",
        "obs_date",
        day_of_week("obs_date").alias("day_of_week"),
        count("*").over(five_day_window).cast("int").alias("frame_days"),
        col("mood_avg").alias("mood_today"),
        *(
            snap_to_zero(avg(source_col).over(five_day_window)).alias(name)
            for name, source_col in FIVE_DAY_FEATURES.items()
        ),
        F.max("mood_avg").over(next_day_window).alias("target_mood"),
    )
    return filter_complete_rows(features, ["mood_today", "target_mood"])
