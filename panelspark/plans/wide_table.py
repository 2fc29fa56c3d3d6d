"""Pivot readings to a wide table and run the related data quality checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.operators.audits import find_missing_variables
from panelspark.operators.reshape import pivot_readings
from panelspark.session import run_concurrently
from panelspark.sources.stages import quarantine
from panelspark.study import SENSOR_VARIABLES

_log = logging.getLogger(__name__)


def run_wide_table(
    observations: DataFrame, folder: str, variables: Sequence[str] = SENSOR_VARIABLES
) -> DataFrame:
    """The wide table of ``variables``. Rows of ambiguous cells go to ``quarantine/cells``."""
    pivot_result, missing_variables = run_concurrently(
        observations.sparkSession,
        lambda: pivot_readings(observations, variables),
        lambda: find_missing_variables(observations, variables),
    )
    if missing_variables:
        _log.warning("requested variables that never occur: %s", missing_variables)
    quarantine(pivot_result.refused, folder, "cells")
    return pivot_result.wide
