"""Query discovery for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockwatch.queries import (
    intake,
    live,
    network,
    occupancy,
    operations,
    readings,
    upkeep,
    weather,
)
from dockwatch.queries.stages import (
    feed_stages,
    stream_stages,
    table_stages,
    weather_stages,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_AND_REPORT_MODULES = (
    intake,
    live,
    upkeep,
    operations,
    weather,
    occupancy,
    readings,
    network,
)
_STAGE_MODULES = (feed_stages, stream_stages, table_stages, weather_stages)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in (*_JOB_AND_REPORT_MODULES, *_STAGE_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
