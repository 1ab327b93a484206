"""Job registry, and reference SQL that defines the expected output of deterministic jobs.

The SQL uses the DuckDB dialect and runs over views named after the input tables. It is written for
clarity on small data, and the tests compare each job's output against it. Each query is stored in
`sql/<job>.sql` next to the job's code; a `${other}` placeholder expands to the query in another file.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

import rankcast.plans
import rankcast.streaming

_PACKAGES = (rankcast.plans, rankcast.streaming)
_SQL_FOLDERS = ("plans/sql", "plans/hotels/sql", "plans/mood/sql", "streaming/sql")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs listed in the job modules' `JOBS`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in _PACKAGES
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def writes_outputs(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job accepts an `output_dir` for writing tables, models or reports."""
    return "output_dir" in inspect.signature(job).parameters


def load_reference_sql(name: str) -> str | None:
    """Load a job's reference SQL with placeholders expanded, or return None if it has none (non-deterministic jobs)."""
    for folder in _SQL_FOLDERS:
        sql_file = resources.files("rankcast").joinpath(f"{folder}/{name}.sql")
        if sql_file.is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{load_reference_sql(match[1])})",
                sql_file.read_text("utf-8"),
            )
    return None
