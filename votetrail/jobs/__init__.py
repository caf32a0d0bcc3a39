"""Built-in jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write tables also take a ``work_dir``. Reuse the same directory to resume from the
previous run. If it is omitted, they use a scratch directory that is removed on application exit.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from votetrail.jobs import (
    charts,
    datasets,
    delivery,
    health,
    learning,
    loading,
    matching,
    patterns,
    stages,
    streams,
    tuning,
    upkeep,
    usage,
)

_JOB_MODULES = (
    loading,
    upkeep,
    streams,
    datasets,
    charts,
    health,
    delivery,
    matching,
    usage,
    patterns,
    tuning,
    learning,
    stages,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_reference_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over the input tables, or None if it has none.

    Reference queries favour clarity over performance so they can be used to validate the jobs.
    A ``{{name}}`` placeholder expands to the query of that name, or to a fragment in ``sql/parts``.
    """
    sql_dir = resources.files(__name__) / "sql"
    for sql_file in (sql_dir / f"{name}.sql", sql_dir / "parts" / f"{name}.sql"):
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{get_reference_sql(match[1])})",
                sql,
            )
    return None
