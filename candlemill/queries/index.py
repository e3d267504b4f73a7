"""Query registry and reference SQL for expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    audits,
    cross_section,
    estimates,
    exposure,
    history,
    ingestion,
    layers,
    learning,
    screens,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    layers,
    audits,
    history,
    series,
    screens,
    cross_section,
    exposure,
    estimates,
    learning,
    streams,
)
QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_FOLDER = files("candlemill.queries") / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and fitted models have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Load a query's independent DuckDB reference SQL, which reads views of the input tables.

    Each ``{other}`` placeholder is recursively replaced with the contents of ``other.sql``.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: expected_sql(match[1]), template)
