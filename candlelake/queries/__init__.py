"""Predefined queries. Each takes a SparkSession and the landing data directory, and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir`. To retain the tables, call the
jobs in `plans` and `streaming` with your own output paths. Queries that can be expressed in plain SQL have
a DuckDB equivalent in `sql/`.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Every public function defined in this package's modules is a query."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_sql_file(name: str) -> Traversable:
    return resources.files(__name__) / "sql" / f"{name}.sql"


def has_sql(name: str) -> bool:
    """Return whether `sql/<name>.sql` exists."""
    return _get_sql_file(name).is_file()


def load_duckdb_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively prepending its `-- uses:` dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = _get_sql_file(cte_name).read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
