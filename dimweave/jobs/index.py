"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimweave.jobs import (
    dimensions,
    feed_health,
    incremental,
    ingestion,
    insights,
    maintenance,
    medallion,
    quality,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    medallion,
    dimensions,
    incremental,
    quality,
    maintenance,
    insights,
    feed_health,
)


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
