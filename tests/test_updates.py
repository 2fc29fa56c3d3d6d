"""Incremental table updates are atomic, idempotent and equivalent to a full rebuild."""

from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from panelspark.plans.uploads import upsert_uploads, init_readings_table
from panelspark.queries import ingestion
from panelspark.sources import versioned_table
from panelspark.sources.versioned_table import VersionedTable
from tests.builders import (
    START,
    make_daily_readings,
    collect_by_key,
    readings,
    count_parquet_rows,
    make_uploads,
    write_observations,
)

LATER_TIMESTAMP = START + timedelta(days=200)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), "key bigint, note string", ["key"]
    )


def notes(spark, keys: range, note_expr: str):
    return spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"{note_expr} AS note"
    )


def test_upserts_and_deletes_apply_before_and_after_compaction(spark, open_table):
    table = open_table()
    assert table.read().count() == 0
    table.upsert(notes(spark, range(8), "'old'"), batch=1)
    table.upsert(notes(spark, range(6, 9), "'new'"))
    table.upsert(
        notes(spark, range(8, 9), "'newer'"), cleared=spark.range(5, 7).toDF("key")
    )

    reopened = open_table()
    expected = dict.fromkeys(range(5), ("old",)) | {7: ("new",), 8: ("newer",)}
    assert collect_by_key(reopened.read(), "key", "note") == expected
    assert sorted(collect_by_key(reopened.updates_since(2), "key")) == [5, 6, 8]

    reopened.compact()
    assert collect_by_key(open_table().read(), "key", "note") == expected
    assert reopened.version.notes == {"batch": 1}
    assert reopened.updates_since(2) is None and len(reopened.unused_folders()) == 3


def test_auto_compacts_when_updates_exceed_base_size(spark, open_table, monkeypatch):
    monkeypatch.setattr(versioned_table, "_FEWEST_PARTS_TO_COMPACT", 2)
    table, part_counts = open_table(), []
    for keys in (range(9000), range(1), range(1), range(9000)):
        table.upsert(notes(spark, keys, "string(id)"))
        part_counts.append(len(table.version.parts))
    assert part_counts == [1, 2, 3, 1] and table.read().count() == 9000


def test_failed_write_preserves_previous_version(spark, open_table):
    table = open_table()
    table.overwrite(notes(spark, range(8), "'old'"))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            notes(spark, range(8), "if(id = 5, raise_error('stopped'), 'new')")
        )
    assert set(collect_by_key(open_table().read(), "key", "note").values()) == {
        ("old",)
    }

    table.overwrite(notes(spark, range(1), "'new'"))
    assert collect_by_key(open_table().read(), "key", "note") == {0: ("new",)}
    assert any("/data/0000000001-" in folder for folder in table.unused_folders())


def test_write_from_stale_snapshot_is_rejected(spark, open_table):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.overwrite(notes(spark, range(2), "'first'"))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(notes(spark, range(3), "'second'"))
    assert open_table().read().count() == 2


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    newer_df = make_uploads(
        spark,
        [
            (2, LATER_TIMESTAMP, 1, "p", START, "mood", None),
            (3, LATER_TIMESTAMP, 9, "p", START, "mood", 4),
        ],
    )
    older_df = make_uploads(
        spark,
        [(4, START, 1, "p", START, "mood", 8), (5, START, 2, None, START, "mood", 8)],
    )
    readings_table = init_readings_table(
        readings(spark, make_daily_readings([5, 6])), str(tmp_path)
    )
    for batch_df in (newer_df, older_df, newer_df, older_df):
        upsert_uploads(readings_table, batch_df, str(tmp_path))
    assert collect_by_key(
        readings_table.read(), "seq", "value", "upload_id", "origin"
    ) == {
        1: (None, 2, "updated"),
        2: (6, None, "kept"),
        9: (4, 3, "inserted"),
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/uploads"))
    assert collect_by_key(quarantined_df, "upload_id", "reason") == {5: ("no id",)}


def test_sparse_upsert_writes_only_changed_rows(spark, tmp_path):
    readings_table = init_readings_table(
        readings(spark, make_daily_readings([5] * 10_000)), str(tmp_path)
    )
    corrections = [
        (seq, LATER_TIMESTAMP, seq, "p", START, "mood", 9)
        for seq in range(1, 10_000, 500)
    ]
    upsert_uploads(readings_table, make_uploads(spark, corrections * 2), str(tmp_path))
    assert count_parquet_rows(tmp_path / "readings") == 10_000 + 20
    assert dict(readings_table.read().groupBy("value").count().collect()) == {
        5: 9980,
        9: 20,
    }


@pytest.mark.parametrize(
    "job", [ingestion.merge_uploads, ingestion.refresh_features_after_uploads]
)
def test_rerun_on_changed_observations_is_rejected(spark, tmp_path, job):
    data_dir = write_observations(tmp_path / "data", make_daily_readings([5] * 6))
    job_dir = str(tmp_path / "job")
    make_uploads(spark, []).write.parquet(f"{data_dir}/observation_uploads.parquet")
    for _ in range(2):
        assert ingestion.merge_uploads(spark, data_dir, job_dir).count() == 6
    write_observations(tmp_path / "data", make_daily_readings([5] * 30))
    with pytest.raises(ValueError, match="have changed"):
        job(spark, data_dir, job_dir)
