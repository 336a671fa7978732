"""Look up the built-in jobs and their reference SQL by name."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cleaning,
    ingestion,
    insights,
    learning,
    quality,
    serving,
    steps,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        ingestion,
        cleaning,
        steps,
        quality,
        tables,
        serving,
        insights,
        learning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if the job has no fixed expected result."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)
