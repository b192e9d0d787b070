"""Entry points for reports and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The accompanying ``.sql`` files are independent reference implementations in DuckDB SQL; see
``cross_checks``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    cleaning,
    finance,
    forecasting,
    incremental,
    inventory,
    publishing,
    purchasing,
    quality,
    sales,
    streams,
)

AREAS = (
    cleaning,
    sales,
    purchasing,
    inventory,
    finance,
    forecasting,
    quality,
    publishing,
    incremental,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points keyed by name, ordered by subject area."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
