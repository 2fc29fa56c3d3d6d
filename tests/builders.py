"""Builders for small test tables of readings. All participants and values are synthetic."""

import csv
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.tables import (
    OBSERVATIONS_SCHEMA,
    UPLOADS_SCHEMA,
    nullify_non_finite_values,
)

START = datetime(2023, 3, 20)

READING_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "id": pa.string(),
        "time": pa.timestamp("us"),
        "variable": pa.string(),
        "value": pa.float64(),
    }
)
UPLOAD_SCHEMA = pa.schema(
    [("upload_id", pa.int64()), ("received_at", pa.timestamp("us")), *READING_SCHEMA]
)


class Reading(NamedTuple):
    seq: int | None
    id: str | None
    time: datetime | None
    variable: str | None
    value: float | None


def as_arrow(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return nullify_non_finite_values(
        spark.createDataFrame(as_arrow(rows, READING_SCHEMA), OBSERVATIONS_SCHEMA)
    )


def make_uploads(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return nullify_non_finite_values(
        spark.createDataFrame(as_arrow(rows, UPLOAD_SCHEMA), UPLOADS_SCHEMA)
    )


def write_observations(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write the rows as the observations table in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(rows, READING_SCHEMA), data_dir / "observations.parquet")
    return str(data_dir)


def count_parquet_rows(directory: Path) -> int:
    """Return the total row count of all Parquet part files under a directory."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def make_daily_readings(
    values: Iterable, id: str = "p", variable: str = "mood", first_seq: int = 1
):
    """Build one reading per day at 09:00."""
    return [
        Reading(
            first_seq + day, id, START + timedelta(days=day, hours=9), variable, value
        )
        for day, value in enumerate(values)
    ]


def make_skewed_readings(max_series_rows: int, seed: int = 0) -> list[Reading]:
    """Build a shuffled, skewed dataset of three long series and several shorter ones.

    The first long series drifts and is long-tailed, the second has a few distinct ratings recorded
    on the hour, and most rows of the third share one timestamp. All have missing values and ties.
    """
    rng = random.Random(seed)

    def random_timestamp(days: int) -> datetime:
        return START + timedelta(seconds=rng.randrange(days * 86400))

    rows = []
    for _ in range(max_series_rows):
        time = random_timestamp(60)
        rows.append(
            (
                "pool",
                time,
                "screen",
                rng.lognormvariate((time - START).days / 20, 1) - 2,
            )
        )
    for _ in range(max_series_rows // 2):
        rows.append(
            (
                "pool",
                random_timestamp(40).replace(minute=0, second=0),
                "mood",
                rng.randint(1, 10),
            )
        )
    for _ in range(max_series_rows // 4):
        time = START if rng.random() < 0.8 else random_timestamp(9)
        rows.append(("stuck", time, "activity", rng.random()))
    for size in (1, 2, 3, 7, 12, 19, 55):
        rows += [
            (f"p{size}", random_timestamp(12), "mood", rng.randint(4, 8))
            for _ in range(size)
        ]
    rows = [(*row[:3], None if rng.random() < 0.08 else float(row[3])) for row in rows]
    rows += [
        ("pool", random_timestamp(5), "battery", None)
        for _ in range(max_series_rows // 8)
    ]
    rng.shuffle(rows)
    return [Reading(3 * i, *row) for i, row in enumerate(rows)]


def group_by_series(rows: Iterable[Reading]) -> dict[tuple, list[Reading]]:
    """Group readings by ``(id, variable)``, sorting each series by ``time`` and ``seq``."""
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.time, row.seq)):
        series[row.id, row.variable].append(row)
    return series


def non_null_values(rows: Iterable[Reading]) -> list[float]:
    return [row.value for row in rows if row.value is not None]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def read_csv_rows(directory: str | Path) -> list[dict[str, str]]:
    """Read the records of a CSV output directory in part-file order, without using Spark."""
    rows = []
    for part_file in sorted(Path(directory).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
