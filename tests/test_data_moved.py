"""Jobs avoid unnecessary shuffles and compress their output."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelspark import settings
from panelspark.operators.neighbours import find_nearest_readings
from panelspark.operators.skew import LookupTable
from panelspark.plans.all_indicators import read_all_indicators, run_all_indicators
from panelspark.plans.cleaning import run_cleaning
from panelspark.plans.uploads import upsert_uploads, init_readings_table
from panelspark.sources.stages import CALENDAR_STAGE, INDICATOR_STAGE
from tests.builders import (
    START,
    make_daily_readings,
    make_skewed_readings,
    readings,
    make_uploads,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def rows_shuffled(spark):
    """Yield a function that runs a DataFrame and counts rows in shuffles containing a column."""

    def sum_shuffle_records(node, column: str) -> int:
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(i), column)
            for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    def count_shuffled_rows(df: DataFrame, column: str) -> int:
        spark.conf.set("spark.sql.adaptive.enabled", False)
        df = df.select("*")
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan(), column)

    yield count_shuffled_rows
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_skewed_series_does_not_inflate_neighbour_shuffle(spark, limits, rows_shuffled):
    rows = [row for row in make_skewed_readings(250) if row.variable == "screen"]
    rows += [
        row
        for n in range(100)
        for row in make_daily_readings(range(20), f"q{n}", "mood", 9000 + 20 * n)
    ]
    readings_df = readings(spark, rows)
    expected = find_nearest_readings(readings_df, lit(True), 5)
    limits(group_rows=100)
    actual = find_nearest_readings(readings_df, lit(True), 5)
    assert_same_rows(
        *(df.selectExpr("seq", "to_json(neighbours) AS n") for df in (actual, expected))
    )
    assert len(rows) <= rows_shuffled(actual, "seq") < 1.5 * len(rows)


def test_large_lookup_avoids_shuffling_most_unmatched_rows(
    spark, limits, rows_shuffled
):
    limits(broadcast_bytes=0)
    df = spark.range(20_000).selectExpr("int(nullif(id div 2, 7)) AS key", "id AS note")
    keys_df = spark.range(-40, 10_000, 20).selectExpr("nullif(id, 20) AS key")
    matched_df, unmatched_df = LookupTable(keys_df, ["key"]).split(df)
    assert_same_rows(matched_df, df.join(keys_df, "key", "left_semi"))
    assert_same_rows(unmatched_df, df.join(keys_df, "key", "left_anti"))
    assert 0 < rows_shuffled(unmatched_df, "note") < 1500


@pytest.fixture
def many_readings(spark):
    """Yield readings that exceed the row limit for uncompressed CSV output."""
    spark.conf.set(settings.PLAIN_CSV_ROWS_KEY, 499)
    yield readings(spark, make_daily_readings([5, 6, None, 7] * 125))
    spark.conf.unset(settings.PLAIN_CSV_ROWS_KEY)


def assert_gzipped(output_dir: Path) -> None:
    compressed = [part.read_bytes() for part in output_dir.glob("part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(content.startswith(b"seq,") for content in decompressed)
    assert 0 < sum(map(len, compressed)) < sum(map(len, decompressed)) / 2


def test_large_cleaning_stages_are_compressed(spark, many_readings, tmp_path):
    cleaned = run_cleaning(many_readings, str(tmp_path))
    assert_gzipped(tmp_path / "calendar")
    assert_gzipped(tmp_path / "indicators")
    assert_same_rows(INDICATOR_STAGE.read(spark, str(tmp_path)), cleaned)
    calendar = CALENDAR_STAGE.read(spark, str(tmp_path))
    assert_same_rows(
        calendar.select("seq", "value"), many_readings.select("seq", "value")
    )


def test_large_all_indicators_table_is_compressed(spark, many_readings, tmp_path):
    result = run_all_indicators(many_readings, str(tmp_path))
    assert_gzipped(tmp_path / "all_indicators")
    written = read_all_indicators(spark, str(tmp_path))
    expected = result.withColumn("variable_mood", col("flags")[0])
    assert_same_rows(written, expected.select(written.columns))


def test_large_upsert_avoids_shuffling_most_unchanged_rows(
    spark, limits, rows_shuffled, tmp_path
):
    limits(broadcast_bytes=0)
    table = init_readings_table(
        readings(spark, make_daily_readings([5] * 10_000)), str(tmp_path)
    )
    upsert_rows = [
        (seq, START, seq, "p", START, "mood", 9) for seq in range(1, 11_000, 50)
    ]
    upsert_uploads(table, make_uploads(spark, upsert_rows), str(tmp_path))
    merged = table.read()
    counts_by_origin = dict(merged.groupBy("origin").count().collect())
    assert counts_by_origin == {"kept": 9800, "updated": 200, "inserted": 20}
    assert 0 < rows_shuffled(merged, "value") < 1000


def test_large_lookup_split_shuffles_only_join_keys(spark, limits, rows_shuffled):
    limits(broadcast_bytes=4000)
    df = spark.range(20_000).selectExpr("int(nullif(id div 2, 7)) AS key", "id AS note")
    keys_df = spark.range(-40, 10_000, 5).selectExpr("nullif(id - id % 10, 20) AS key")
    matched_df, unmatched_df = LookupTable(keys_df, ["key"]).split(df)
    assert_same_rows(matched_df, df.join(keys_df, "key", "left_semi"))
    assert_same_rows(unmatched_df, df.join(keys_df, "key", "left_anti"))
    assert rows_shuffled(matched_df, "note") == rows_shuffled(unmatched_df, "note") == 0


def test_readings_table_and_updates_use_zstd_compression(spark, tmp_path):
    table = init_readings_table(
        readings(spark, make_daily_readings([5, 6])), str(tmp_path)
    )
    upsert_uploads(
        table,
        make_uploads(spark, [(1, START, 1, "p", START, "mood", 9)]),
        str(tmp_path),
    )
    footers = [
        pq.read_metadata(path) for path in (tmp_path / "readings").rglob("*.parquet")
    ]
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert len(codecs) >= 2 and set(codecs) == {"ZSTD"}
