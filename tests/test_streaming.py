"""Streaming jobs reach the same table whatever the arrival order, batches and restarts."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelspark.queries import streams, streams_sql
from panelspark.streaming.runner import read_parquet_stream
from panelspark.streaming.uploads import keep_rating_pairs
from panelspark.study import AROUSAL, VALENCE
from tests.builders import (
    START,
    make_daily_readings,
    readings,
    count_parquet_rows,
    make_uploads,
)
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    streams.stream_daily_rollup: "observations",
    streams.stream_latest_mood_features: "observations",
    streams.stream_upload_upsert: "observation_uploads",
    streams.stream_upload_profile: "observation_uploads",
    streams.stream_arousal_valence_pairs: "observation_uploads",
}


@pytest.mark.parametrize("job", JOBS)
def test_shuffled_deliveries_a_crash_and_a_month_old_file(
    spark, awkward_dir, tmp_path, job
):
    stored = pq.read_table(f"{awkward_dir}/{JOBS[job]}.parquet")
    deliveries = np.array_split(np.random.default_rng(0).permutation(len(stored)), 3)
    inbox = tmp_path / f"{JOBS[job]}.parquet"
    folder = tmp_path / "job"
    inbox.mkdir()

    def deliver_and_run(*numbers: int, days_old: int = 0):
        for number in numbers:
            pq.write_table(stored.take(deliveries[number]), inbox / f"{number}.parquet")
            os.utime(inbox / f"{number}.parquet", (time.time() - days_old * 86400,) * 2)
        return job(spark, str(tmp_path), str(folder))

    deliver_and_run(0, 1)
    # As if the job had died after writing its second batch, but before noting that it had.
    for record in ("1", ".1.crc"):
        (folder / "checkpoint/commits" / record).unlink()
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), awkward_dir)
    assert_same_rows(deliver_and_run(2, days_old=30), expected)

    pq.write_table(stored, inbox / "0.parquet")
    with pytest.raises(ValueError, match="0.parquet has changed"):
        deliver_and_run()


@pytest.mark.parametrize("job", JOBS)
def test_a_changed_single_file_never_gives_a_stale_answer(
    spark, awkward_dir, tmp_path, job
):
    name = f"{JOBS[job]}.parquet"
    folder = str(tmp_path / "job")
    stored = pq.read_table(f"{awkward_dir}/{name}")
    pq.write_table(stored[:1], tmp_path / name)
    assert_same_rows(
        job(spark, str(tmp_path), folder), job(spark, str(tmp_path), folder)
    )
    pq.write_table(stored, tmp_path / name)
    with pytest.raises(ValueError, match="has changed"):
        job(spark, str(tmp_path), folder)


def test_a_batch_for_one_date_writes_only_that_date(spark, tmp_path):
    inbox = tmp_path / "observations.parquet"
    folder = tmp_path / "job"
    for rows in (
        make_daily_readings([5] * 100),
        make_daily_readings([7], first_seq=200),
    ):
        readings(spark, rows).coalesce(1).write.parquet(str(inbox), mode="append")
        rollup = streams.stream_daily_rollup(spark, str(tmp_path), str(folder))
    assert count_parquet_rows(folder / "table") == 100 + 1
    assert dict(rollup.groupBy("mean").count().collect()) == {5: 99, 6: 1}


def test_the_pairs_of_a_crowded_instant_are_made_by_several_tasks(spark, tmp_path):
    sides = [AROUSAL, VALENCE] * 30
    crowd = [
        (n, START, n, "pool", START, variable, 1) for n, variable in enumerate(sides)
    ]
    make_uploads(spark, crowd).write.parquet(str(tmp_path / "inbox"))
    arriving = read_parquet_stream(
        spark, str(tmp_path / "inbox"), "observation_uploads"
    )
    pairs = keep_rating_pairs(arriving, str(tmp_path / "job"))
    by_task = dict(pairs.groupBy("_metadata.file_name").count().collect())
    assert sum(by_task.values()) == pairs.distinct().count() == 900
    assert max(by_task.values()) < 450
