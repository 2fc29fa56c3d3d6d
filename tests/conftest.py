"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from panelspark import settings
from panelspark.session import build_session
from tests.awkward_tables import write_edge_case_tables

BROADCAST_THRESHOLD_KEYS = (
    settings.BROADCAST_BYTES_KEY,
    "spark.sql.autoBroadcastJoinThreshold",
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving; results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Amsterdam",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study_dir(data_root) -> str:
    """Return the path of a dataset large enough for meaningful estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path of a copy of the smallest dataset with all edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def limits(spark):
    """Lower the size thresholds for one test, so that small inputs are partitioned like large ones."""

    def set_limits(
        group_rows: int | None = None, broadcast_bytes: int | None = None
    ) -> None:
        overrides = {
            settings.GROUP_ROWS_KEY: group_rows,
            **dict.fromkeys(BROADCAST_THRESHOLD_KEYS, broadcast_bytes),
        }
        for key, value in overrides.items():
            if value is not None:
                spark.conf.set(key, value)
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", group_rows is None
        )

    yield set_limits
    for key in (
        settings.GROUP_ROWS_KEY,
        *BROADCAST_THRESHOLD_KEYS,
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        spark.conf.unset(key)
