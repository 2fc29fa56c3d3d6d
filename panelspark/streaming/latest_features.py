"""Maintain each participant's latest mood features for scoring, handling out-of-order ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, desc, expr, lit, row_number

from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.values import sample_std
from panelspark.operators.features import ROLLING_FEATURES, LAG_FEATURES
from panelspark.operators.selection import filter_complete_rows, filter_by_variables
from panelspark.operators.series_windows import FIVE_DAYS
from panelspark.operators.skew import join_lookup
from panelspark.sources.tables import to_ddl_schema
from panelspark.sources.versioned_table import VersionedTable
from panelspark.streaming.runner import run_stream
from panelspark.study import MOOD
from panelspark.workspace import materialize

_LATEST_FEATURES_SCHEMA = (
    "id string, seq bigint, time timestamp_ntz, mood double, n bigint, "
    + to_ddl_schema(dict.fromkeys((*ROLLING_FEATURES, *LAG_FEATURES), "double"))
)


def _prune_expired_ratings(ratings_df: DataFrame) -> DataFrame:
    """Keep the ratings needed for each id's latest rolling window and lags.

    Adds a ``latest`` array of the id's most recent ratings to each row. An id's latest timestamp
    never decreases, so pruned ratings are never needed again. Each task keeps only its local top N
    before the shuffle, so a hot key is not collected into a single partition.
    """
    latest_first_window = Window.partitionBy("id").orderBy(desc("time"), desc("seq"))
    latest_df = (
        ratings_df.withColumn("age", row_number().over(latest_first_window))
        .filter(f"age <= {len(LAG_FEATURES) + 1}")
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                latest="sort_array(collect_list((time, seq, value)), false)"
            )
        )
    )
    return (
        join_lookup(ratings_df, latest_df, ["id"], "inner")
        .withColumn("in_frame", expr("latest[0].time - time") < lit(FIVE_DAYS))
        .filter("in_frame OR array_contains(latest.seq, seq)")
    )


def _compute_features(retained_df: DataFrame) -> DataFrame:
    mean_name, std_name = ROLLING_FEATURES
    latest_exprs = {
        "seq": "latest[0].seq",
        "time": "latest[0].time",
        "mood": "latest[0].value",
    }
    lag_exprs = {
        name: f"get(latest, {offset}).value" for name, offset in LAG_FEATURES.items()
    }
    return (
        retained_df.filter("in_frame")
        .groupBy("id", *to_aliased_columns(**latest_exprs, **lag_exprs))
        .agg(
            count("*").alias("n"),
            avg("value").alias(mean_name),
            sample_std("value").alias(std_name),
        )
    )


def keep_latest_mood_features(
    observations: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the features of each participant's latest raw rating in ``<folder>/table``.

    State is stored in ``<folder>/history``, which retains only the ratings that are still needed.
    It records the last processed batch ID and is written second, so no batch is counted twice.
    """
    spark = observations.sparkSession
    ratings_df = filter_complete_rows(
        filter_by_variables(observations, MOOD).select("id", "seq", "time", "value")
    )
    history_table = VersionedTable(
        spark, f"{folder}/history", ratings_df.schema, ["id"]
    )
    features_table = VersionedTable(
        spark, f"{folder}/table", _LATEST_FEATURES_SCHEMA, ["id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= history_table.version.notes.get("batch", -1):
            return
        history_df = join_lookup(
            history_table.read(), batch_df.select("id").distinct(), ["id"], "left_semi"
        )
        retained_df = _prune_expired_ratings(
            materialize(history_df.unionByName(batch_df))
        )
        features_table.upsert(_compute_features(retained_df))
        history_table.upsert(retained_df, batch=batch_id)

    run_stream(spark, ratings_df.writeStream.foreachBatch(process_batch), folder, every)
    return features_table.read()
