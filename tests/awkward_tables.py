"""Copies of the study tables with edge-case rows added.

All added rows are synthetic, and the malformed export lines are corrupted on purpose.
"""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import as_arrow

# Falls in the hour skipped by the daylight saving transition in Europe/Amsterdam.
DST_GAP_TIME = datetime(2023, 3, 26, 2, 30, 0, 7)
NEW_YEAR = datetime(2023, 1, 1, 23, 59, 59, 999999)


def _edge_case_observations() -> list[tuple]:
    ratings = [7, 7, 7, 1, 7, nan, 7, 8, inf, 7, 4, 6]
    hours = [0, 0, 1, 24, 120, 120, 121, 144, 400, 401, 402, 520]
    rows = [
        ("odd", DST_GAP_TIME + timedelta(hours=hour), "mood", value)
        for hour, value in zip(hours, ratings)
    ]
    rows += [
        ("flat", DST_GAP_TIME + timedelta(days=day), "mood", 6.1) for day in range(7)
    ]
    rows += [
        ("flat", DST_GAP_TIME + timedelta(days=day), "activity", day / 7)
        for day in range(7)
    ]
    rows += [
        ("flat", DST_GAP_TIME + timedelta(days=day), "screen", 0.1) for day in range(7)
    ]
    rows += [
        ("blank", DST_GAP_TIME + timedelta(hours=hour), "mood", None)
        for hour in range(6)
    ]
    rows += [
        ("odd", DST_GAP_TIME, "appCat.game", value) for value in (1, 1, 2, None, nan)
    ]
    rows += [
        ("odd", NEW_YEAR, "zero", value) for value in (0.0, -0.0, -0.0, 1, 1, -inf)
    ]
    rows += [("odd", NEW_YEAR, "tiny", -step / 10000) for step in range(11)]
    rows += [("odd", None, "ten levels", value) for value in (*range(10), -0.0)]
    for id, time in (
        ("odd", DST_GAP_TIME),
        (None, DST_GAP_TIME),
        ("odd", None),
        (None, None),
    ):
        rows += [(id, time, "circumplex.arousal", value) for value in (1, None)]
        rows += [(id, time, "circumplex.valence", value) for value in (-2, 0, 0)]
    for text in (
        "",
        " ",
        "NA",
        "NaN",
        "007",
        ' a,"b" ',
        "back\\slash\\",
        "two\nlines",
        "cr\r\n",
    ):
        rows += [(text, NEW_YEAR, text, 0.1 + 0.2)]
    rows += [
        ("timeless", None, "appCat.never timed", 5),
        ("timeless", None, "mood", 3),
        ("\N{GRINNING FACE}", NEW_YEAR, "appCat.\N{GRINNING FACE}", 0),
        ("\N{FULLWIDTH TILDE}", NEW_YEAR, "appCat.\N{FULLWIDTH TILDE}", None),
        ("odd", NEW_YEAR, "it's `quoted`", 1.2345678901234567e-300),
        ("odd", NEW_YEAR, None, 123456789.125),
        ("odd", NEW_YEAR, "screen", 86400),
    ]
    return [(-5, "timeless", None, None, None)] + [
        (1_000_000 + 7 * i, *row) for i, row in enumerate(rows)
    ]


def _edge_case_uploads() -> list[tuple]:
    late_arrival = DST_GAP_TIME + timedelta(days=30)
    rows = [
        (late_arrival, 1_000_000, "moved", DST_GAP_TIME, "mood", 2),
        (late_arrival, 1_000_007, "odd", DST_GAP_TIME, "mood", 9),
        (late_arrival, 1_000_007, "odd", DST_GAP_TIME, "mood", inf),
        (DST_GAP_TIME, 1_000_007, "odd", DST_GAP_TIME, "mood", 3),
        (late_arrival, 1_000_014, None, DST_GAP_TIME, "mood", 3),
        (late_arrival, -9, "flat", NEW_YEAR, "sms", 1),
        (
            DST_GAP_TIME,
            77_000_001,
            "early",
            DST_GAP_TIME + timedelta(microseconds=1),
            "clock ahead",
            nan,
        ),
        (DST_GAP_TIME, 77_000_002, "odd", DST_GAP_TIME, "circumplex.arousal", 1),
        (late_arrival, 77_000_003, "odd", DST_GAP_TIME, "circumplex.valence", None),
        (late_arrival, 77_000_003, "odd", DST_GAP_TIME, "circumplex.valence", 2),
        (late_arrival, None, "odd", DST_GAP_TIME, "circumplex.valence", 2),
        (late_arrival, 77_000_004, "odd", None, "untimed", 2),
    ]
    uploads = [(9_000_000 + i, *row) for i, row in enumerate(rows)]
    return uploads + uploads[::2]


def _edge_case_export_lines() -> list[tuple]:
    lines = [
        '"",id,"time",variable,value',
        ",id,time,variable",
        " ",
        '1,"a,""b""",2023-03-26 02:30:00.000007, x ,+.5e-3',
        '"000000000000000002","NA","",NaN,"NA"',
        "3,na,2024-02-29 23:59:59.9,mood,5.",
        "1234567890123456789,a,2023-01-01 00:00:00,mood,1",
        "\N{ARABIC-INDIC DIGIT FOUR},a,2023-01-01 00:00:00,mood,1",
        "NA,a,never,mood,none",
        '5,a"b,2023-01-01 00:00:00,mood,1',
        '5,"a"b,2023-01-01 00:00:00,mood,1',
        '5,"a,2023-01-01 00:00:00,mood,1',
        "5,a,2023-01-01 00:00:00,mood,1,",
        '5,"' + 'x""' * 20000 + '",,mood,1',
    ]
    for time in ("2023-02-29 10:00:00", "2023-01-01 24:00:00", "2023-01-01 10:00:60"):
        lines.append(f"6,a,{time},mood,1")
    for time in (
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.1234567",
        "nan",
    ):
        lines.append(f"7,a,{time},mood,x")
    for value in ("1e999", "Infinity", " 1", "1d", "0x10", "1e", ".", "nan"):
        lines.append(f"8,a,2023-01-01 10:00:00,mood,{value}")
    return [(900_000 + i, "odd/name: 100%.csv", line) for i, line in enumerate(lines)]


def _edge_case_scores() -> list[tuple]:
    rows = [
        ("unusable", 5, [0.2, nan, 0.8]),
        ("unusable", inf, [0.2, 0.0, 0.8]),
        ("unusable", 5, [0.25] * 4),
        ("one-sided", 4, [0.0, 0.0, 1.0]),
        ("one-sided", 6, [0.0, 0.5, 0.5]),
        ("one-sided", 6 + 1e-12, [0.0, 0.0, 1.5]),
    ]
    return [(900_000 + i, *row) for i, row in enumerate(rows)]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy each table from ``source_dir`` to ``target_dir``, prepending and appending edge-case rows."""
    edge_cases_by_table = {
        "observations": _edge_case_observations(),
        "observation_uploads": _edge_case_uploads(),
        "export_lines": _edge_case_export_lines(),
        "holdout_scores": _edge_case_scores(),
        "variable_catalog": [("zero", None, nan, 0.5), ("tiny", None, -0.0005, nan)],
    }
    for name, rows in edge_cases_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        before, after = (
            as_arrow(half, source_table.schema) for half in (rows[::2], rows[1::2])
        )
        pq.write_table(
            pa.concat_tables([before, source_table, after]),
            target_dir / f"{name}.parquet",
        )
