"""Streaming jobs for the upload feed, which has at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from panelspark.functions.calendar import whole_seconds_between
from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.pairs import CIRCUMPLEX_VARIABLES, salted_join_on_timestamp
from panelspark.operators.selection import filter_by_variables
from panelspark.operators.uploads import filter_valid_uploads
from panelspark.plans.uploads import upsert_uploads, open_readings_table
from panelspark.streaming.rollups import maintain_daily_table
from panelspark.streaming.runner import run_stream
from panelspark.study import AROUSAL, VALENCE


def keep_current_readings(
    uploads: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest version of each uploaded reading in ``<folder>/readings``.

    The table is the only state. Micro-batches are merged by version, so late-arriving stale uploads
    and replayed batches have no effect. Invalid uploads are quarantined.
    """
    spark = uploads.sparkSession
    readings_table = open_readings_table(spark, folder)
    writer = uploads.writeStream.foreachBatch(
        lambda batch_df, _: upsert_uploads(readings_table, batch_df, folder)
    )
    run_stream(spark, writer, folder, every)
    return readings_table.read().drop("origin")


def keep_upload_profile(
    uploads: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain upload and null counts, value statistics and max delay per variable and received date."""
    profile_df = (
        uploads.filter("variable IS NOT NULL")
        .dropDuplicates(["upload_id"])
        .groupBy("variable", *to_aliased_columns(received_date="date(received_at)"))
        .agg(
            *to_aliased_columns(
                uploads="count(*)",
                missing="count(*) - count(value)",
                min_value="min(value)",
                max_value="max(value)",
                mean="avg(value)",
            ),
            F.max(whole_seconds_between("time", "received_at")).alias(
                "max_delay_seconds"
            ),
        )
    )
    return maintain_daily_table(
        profile_df, ["variable"], "received_date", folder, every
    )


def keep_rating_pairs(
    uploads: DataFrame, folder: str, every: str | None = None, num_salts: int = 3
) -> DataFrame:
    """Join arousal and valence uploads on id and time, appending the pairs to ``<folder>/table``.

    Ratings stay in the join state indefinitely so that late matches are found. Each is replicated
    ``num_salts`` times, which spreads a skewed timestamp over ``num_salts ** 2`` join keys. The salt
    count is part of the checkpointed state, so it must not change between runs in the same folder.
    """
    spark = uploads.sparkSession
    output_path = f"{folder}/table"
    ratings_df = filter_by_variables(
        filter_valid_uploads(uploads), AROUSAL, VALENCE
    ).dropDuplicates(["upload_id"])
    pairs_df = (
        salted_join_on_timestamp(
            ratings_df,
            ["upload_id", "received_at"],
            dict.fromkeys(CIRCUMPLEX_VARIABLES, num_salts),
        )
        .withColumn("paired_at", greatest("arousal_received_at", "valence_received_at"))
        .drop("arousal_received_at", "valence_received_at")
    )
    run_stream(
        spark,
        pairs_df.writeStream.format("parquet").option("path", output_path),
        folder,
        every,
    )
    return spark.read.schema(pairs_df.schema).parquet(output_path)
