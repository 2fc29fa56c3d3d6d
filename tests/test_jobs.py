"""Test batch job outputs and rerun behaviour."""

import csv
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.pandas.types import from_arrow_schema

from panelspark.cli import main
from panelspark.plans import export_chain
from panelspark.plans.all_indicators import read_all_indicators, run_all_indicators
from panelspark.plans.profile_report import run_profile_report
from panelspark.plans.wide_table import run_wide_table
from panelspark.queries import (
    exploration_sql,
    features,
    ingestion,
    ingestion_sql,
    profiling_sql,
)
from panelspark.sources.csv_files import read_csv, write_csv
from panelspark.sources.exports import read_observations_csv
from panelspark.sources.stages import INDICATOR_STAGE, LABELLED_STAGE
from panelspark.sources.tables import write_parquet
from tests.builders import read_csv_rows, make_daily_readings, readings
from tests.comparison import assert_same_rows, run_sql


def list_entry_names(directory: Path) -> set[str]:
    return {entry.name for entry in directory.iterdir()}


def assert_reports_match(
    spark, output_dir: Path, data_dir: str, **sql_by_report: str
) -> None:
    for name, sql in sql_by_report.items():
        expected = run_sql(sql, data_dir)
        schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert_same_rows(
            read_csv(spark, f"{output_dir}/reports/{name}", schema, True), expected
        )


@pytest.fixture
def few_pivot_values(spark):
    """Lower Spark's limit on collected pivot values to check that no report depends on it."""
    spark.conf.set("spark.sql.pivotMaxValues", 3)
    yield
    spark.conf.unset("spark.sql.pivotMaxValues")


def test_indicator_columns_for_new_variables_round_trip(spark, tmp_path):
    names = ["Mood", "Step.Count", 'a,"b`\n ', "mood", "n#1", "step.count", "steps"]
    rows = [
        make_daily_readings([1], variable=name, first_seq=seq)[0]
        for seq, name in enumerate(names)
    ]
    run_all_indicators(readings(spark, rows), str(tmp_path))
    reloaded = read_all_indicators(spark, str(tmp_path))
    flags = [
        "Mood#1",
        "Step.Count#2",
        'a,"b`\n ',
        "mood",
        "n#1#5",
        "step.count#6",
        "steps",
    ]
    assert reloaded.columns[12:] == [f"variable_{flag}" for flag in flags]
    assert {row.seq: row[12:] for row in reloaded.collect()} == {
        seq: tuple(i == seq for i in range(7)) for seq in range(7)
    }


def test_profile_report_files(spark, awkward_dir, tmp_path, few_pivot_values):
    main(["profile", awkward_dir, str(tmp_path)])
    assert_reports_match(
        spark,
        tmp_path,
        awkward_dir,
        distributions=profiling_sql.DISTRIBUTION_PROFILE,
        variable_correlations=profiling_sql.VARIABLE_CORRELATIONS,
    )

    [overview] = (tmp_path / "reports/overview").glob("*.csv")
    expected = run_sql(profiling_sql.DATASET_OVERVIEW_REPORT, awkward_dir).to_pylist()
    lines = list(csv.reader(overview.read_text().splitlines()))
    assert lines == [[row["metric"], row["value"]] for row in expected]

    report = read_csv_rows(tmp_path / "reports/variables")
    expected_report = run_sql(profiling_sql.PROFILE_REPORT_JOB, awkward_dir).sort_by(
        "place"
    )
    assert [line["Variable"] for line in report] == expected_report[
        "variable"
    ].to_pylist()
    [zero_row] = (line for line in report if line["Variable"] == "zero")
    assert list(zero_row.values()) == [
        "zero",
        "Categorical",
        "5",
        "16.7",
        *"-----",
        "2",
        "0.0",
    ]


def test_warns_when_variable_has_no_usable_cells(spark, tmp_path, caplog):
    duplicate_rows = make_daily_readings(
        range(11), variable="screen"
    ) + make_daily_readings(range(11), variable="screen", first_seq=20)
    with caplog.at_level(logging.WARNING, "panelspark"):
        run_profile_report(readings(spark, duplicate_rows), str(tmp_path))
    assert "without a usable cell: ['screen']" in caplog.text
    assert len(read_csv_rows(tmp_path / "reports/refused_cells")) == 11


def test_exploration_report_files(spark, awkward_dir, tmp_path, few_pivot_values):
    main(["explore", awkward_dir, str(tmp_path)])
    assert_reports_match(
        spark,
        tmp_path,
        awkward_dir,
        variable_inventory=profiling_sql.VARIABLE_INVENTORY,
        mood_regressions=exploration_sql.DAILY_MOOD_REGRESSION,
        usage_correlations=exploration_sql.USAGE_MOOD_CORRELATIONS,
    )
    row_counts = {
        report.name: len(read_csv_rows(report))
        for report in tmp_path.glob("reports/[a-z]*")
    }
    assert len(row_counts) == 13 and all(row_counts.values())
    assert (
        row_counts["mood_histogram"],
        row_counts["mood_density"],
        row_counts["time_span"],
    ) == (10, 200, 1)


def test_ambiguous_cells_are_quarantined(spark, tmp_path, caplog):
    rows = make_daily_readings([1, 2], variable="screen") + make_daily_readings(
        [1], variable="screen", first_seq=3
    )
    with caplog.at_level(logging.WARNING, "panelspark"):
        wide_df = run_wide_table(
            readings(spark, rows), str(tmp_path), ["screen", "appCat.game"]
        )
    assert [row[2:] for row in wide_df.collect()] == [(2, None)]
    assert sorted(pq.read_table(tmp_path / "quarantine/cells")["seq"].to_pylist()) == [
        1,
        3,
    ]
    assert "never occur: ['appCat.game']" in caplog.text


def test_network_inputs_are_also_written_as_sequences(spark, awkward_dir, tmp_path):
    feature_rows = features.network_inputs(spark, awkward_dir, str(tmp_path)).collect()
    written = pq.read_table(tmp_path / "sequences.parquet").to_pylist()
    assert {row["seq"]: row["sequence"] for row in written} == {
        row.seq: [list(row[1:-1])] for row in feature_rows
    }


def test_ingest_loads_or_quarantines_every_line_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        parsed_df = ingestion.ingest_observation_csv(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        parsed_df, run_sql(ingestion_sql.INGEST_OBSERVATION_CSV, awkward_dir)
    )
    rejected = run_sql(ingestion_sql.CSV_REJECT_REPORT, awkward_dir).drop_columns(
        "line_id"
    )
    assert_same_rows(pq.read_table(tmp_path / "quarantine/lines"), rejected)
    assert set(rejected["reason"].to_pylist()) == {"fields", "seq", "time", "value"}


@pytest.mark.parametrize("parts", [1, 4])
def test_byte_order_mark_is_rejected_regardless_of_partitioning(spark, tmp_path, parts):
    line = "1,p,2023-03-01 09:00:00,mood,5"
    lines = [(n, "a.csv", text) for n, text in enumerate([f"\ufeff{line}", line] * 2)]
    lines_df = spark.createDataFrame(
        lines, ["line_id", "file_name", "line"]
    ).repartition(parts)
    lines_df.write.parquet(str(tmp_path / "export_lines.parquet"))
    parsed_df = ingestion.ingest_observation_csv(
        spark, str(tmp_path), str(tmp_path / "job")
    )
    assert parsed_df.count() == 2
    rejected = pq.read_table(tmp_path / "job/quarantine/lines")
    assert rejected["line"].to_pylist() == [f"\ufeff{line}"] * 2


def test_writers_do_not_overwrite_unmanaged_files(spark, tmp_path):
    user_file = tmp_path / "calendar/notes.txt"
    user_file.parent.mkdir()
    user_file.write_text("keep")
    for write in (write_csv, write_parquet):
        for path in (user_file, user_file.parent):
            with pytest.raises(FileExistsError):
                write(spark.range(1), str(path))
    assert user_file.read_text() == "keep"


def test_csv_exports_can_be_read_directly(spark, tmp_path):
    export = tmp_path / "export.csv"
    export.write_text(
        ',id,time,variable,value\n"7","p",2023-03-20 09:00:00.000,"mood",NA\n'
    )
    assert read_observations_csv(spark, str(export)).collect() == make_daily_readings(
        [None], first_seq=7
    )

    # This line is intentionally malformed.
    export.write_text("8,p,20/03/2023 09:00,mood,7\n")
    with pytest.raises(SparkRuntimeException, match="bad time in export.csv"):
        read_observations_csv(spark, str(export)).collect()


def test_export_chain_resumes_after_interruption(
    spark, data_root, tmp_path, monkeypatch
):
    tables_dir = data_root / "sf0.001"
    exports_dir = tmp_path / "exports"
    stages_dir = tmp_path / "stages"
    exports_dir.mkdir()
    for row in (
        pq.read_table(tables_dir / "export_lines.parquet")
        .sort_by("line_id")
        .to_pylist()
    ):
        with (exports_dir / row["file_name"]).open(
            "a", encoding="utf-8", newline=""
        ) as export:
            export.write(row["line"] + "\r\n")

    def write_partial_then_fail(cleaned, output_dir):
        write_indicator_stage(cleaned.limit(10), output_dir)
        raise InterruptedError

    write_indicator_stage = export_chain.write_indicator_stage
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export_chain, "write_indicator_stage", write_partial_then_fail)
        main(["chain", str(exports_dir), str(stages_dir)])
    calendar_files = list_entry_names(stages_dir / "calendar")
    assert len(read_csv_rows(INDICATOR_STAGE.path(stages_dir))) == 10

    main(["chain", str(exports_dir), str(stages_dir)])
    assert list_entry_names(stages_dir / "calendar") == calendar_files
    expected = run_sql(ingestion_sql.CSV_TO_LABELLED_FEATURES, tables_dir)
    assert_same_rows(LABELLED_STAGE.read(spark, str(stages_dir)), expected)

    main(["chain", str(min(exports_dir.iterdir())), str(stages_dir)])
    assert list_entry_names(stages_dir / "calendar") != calendar_files
    assert LABELLED_STAGE.read(spark, str(stages_dir)).count() < len(expected)


def test_queries_can_be_listed_and_saved(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "missing_by_participant" in capsys.readouterr().out
    main(
        [
            "query",
            "missing_by_participant",
            awkward_dir,
            "--save",
            str(tmp_path / "gaps"),
        ]
    )
    expected = run_sql(profiling_sql.MISSING_BY_PARTICIPANT, awkward_dir)
    assert_same_rows(pq.read_table(tmp_path / "gaps"), expected)
