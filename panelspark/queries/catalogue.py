"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelspark.queries import (
    cleaning,
    exploration,
    features,
    ingestion,
    modelling,
    profiling,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            profiling,
            exploration,
            cleaning,
            features,
            modelling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
