"""Look up jobs and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import (
    answers,
    learning,
    markets,
    movements,
    preparation,
    quality,
    routes,
    storage,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    storage,
    preparation,
    answers,
    quality,
    markets,
    movements,
    routes,
    streams,
    learning,
)
_SQL_DIR = files("airtally.plans") / "sql"


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Approximate and ML jobs have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def job_sql(name: str) -> str:
    """Return the job's reference DuckDB query, which reads views named after the input tables."""
    return render_sql(_read_sql(name))


def render_sql(statement: str) -> str:
    """Prepend the shared definitions to the statement and expand each ``${job}`` placeholder."""
    return f"{_read_sql('_common')}SELECT * FROM {_render_subquery(statement)}"


def _render_subquery(statement: str) -> str:
    expanded = re.sub(
        r"\$\{(\w+)\}", lambda match: _render_subquery(_read_sql(match[1])), statement
    )
    return f"(\n{expanded})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()
