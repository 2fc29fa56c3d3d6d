"""Helpers for comparing actual and expected results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [(True, 0) if row[i] is None else (False, row[i]) for i in column_order]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    found, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (found, expected)
    )
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} != {_column_types(expected)}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"
    pairs = zip(_sorted_rows(found), _sorted_rows(expected))
    mismatches = [pair for pair in pairs if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_same_entries(found: dict, expected: dict) -> None:
    """Assert that both dicts have the same keys and values, within floating-point tolerance."""
    assert found.keys() == expected.keys(), "the keys differ"
    mismatches = [(key, found[key], value) for key, value in expected.items()]
    mismatches = [entry for entry in mismatches if not _values_match(*entry[1:])]
    assert not mismatches, f"{len(mismatches)} entries differ, such as {mismatches[0]}"
