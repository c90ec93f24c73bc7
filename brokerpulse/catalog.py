"""Registry of named queries and the reference SQL that defines their expected results.

A named query is a public function ``(spark, input_folder)`` in one of the ``queries`` modules. Its
reference SQL, if any, is in ``sql/<name>.sql`` in the same package. That SQL targets DuckDB,
assumes the default run time and as-of date, and is only executed by tests.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_SUBPACKAGES = ("jobs", "models", "plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SWAPS_PATTERN = re.compile(r"^-- swaps: (\w+) for (\w+)$", re.MULTILINE)


@cache
def named_queries() -> dict[str, Callable[..., DataFrame]]:
    module_names = [
        module.name
        for subpackage in _SUBPACKAGES
        for module in walk_packages(
            [str(_PACKAGE / subpackage)], f"{__package__}.{subpackage}."
        )
    ]
    modules = [import_module(name) for name in module_names if name.endswith("queries")]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _sql_files()


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and resolve its dependencies into an executable statement."""
    return resolve_sql_dependencies(_read_sql_file(name))


def resolve_sql_dependencies(sql: str) -> str:
    """Prepend the direct and transitive ``-- uses:`` dependencies of ``sql`` as CTEs.

    A file with ``-- swaps: <original> for <replacement>`` directives gets its own CTE scope, in
    which the replacement file is loaded under the original's name.
    """
    ctes: dict[str, str] = {}
    overrides = dict(_SWAPS_PATTERN.findall(sql))

    def add_dependencies(statement: str) -> None:
        for name in (
            ", ".join(_USES_PATTERN.findall(statement)).replace(",", " ").split()
        ):
            dependency_sql = _read_sql_file(overrides.get(name, name))
            if _SWAPS_PATTERN.search(dependency_sql):
                dependency_sql = resolve_sql_dependencies(dependency_sql)
            else:
                add_dependencies(dependency_sql)
            ctes.setdefault(name, f"{name} AS (\n{dependency_sql})")

    add_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


def _read_sql_file(name: str) -> str:
    return _sql_files()[name].read_text(encoding="utf-8")


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.rglob("sql/*.sql")}
