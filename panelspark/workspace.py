"""Helpers for the shared directory that stores checkpoints and, by default, job output."""

import json
import tempfile
import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import to_aliased_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/panelspark/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        get_shared_folder(spark)
    return df.checkpoint()


def materialize_and_measure(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, SimpleNamespace]:
    """:func:`materialize` ``df``, collecting its ``rows`` count and SQL aggregates in the same pass."""
    observed_df = df.observe(
        "measures", *to_aliased_columns(rows="count(*)", **metric_exprs)
    )
    checkpointed_df = materialize(observed_df)
    # An ``Observation`` would block on a listener event, which may be dropped under heavy load.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, SimpleNamespace(**json.loads(metrics_row.json()))
