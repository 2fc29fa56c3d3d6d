"""Ingest raw CSV exports into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.session import run_concurrently
from panelspark.sources.exports import (
    select_accepted_readings,
    parse_lines,
    select_rejected_lines,
)
from panelspark.sources.stages import quarantine
from panelspark.sources.tables import read_table, table_path, write_parquet
from panelspark.workspace import materialize


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse the lines and materialize the result for reuse by both outputs.

    The raw text is retained only for rejected lines.
    """
    parsed = parse_lines(lines)
    return materialize(
        parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
    )


def run_ingest(lines: DataFrame, folder: str) -> DataFrame:
    """Write the accepted lines as ``observations.parquet`` and quarantine the malformed ones.

    ``folder`` can then serve as the data folder of the other jobs. Returns the written table.
    """
    spark = lines.sparkSession
    parsed = parse_and_materialize(lines)
    run_concurrently(
        spark,
        lambda: write_parquet(
            select_accepted_readings(parsed), table_path(folder, "observations")
        ),
        lambda: quarantine(select_rejected_lines(parsed), folder, "lines"),
    )
    return read_table(spark, folder, "observations")
