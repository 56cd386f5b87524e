"""Registry of runnable queries and their equivalent SQL."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Query = TypeVar("Query", bound=Callable[..., DataFrame])

_PACKAGE_DIR = Path(__file__).parent
_VIEWS_DIR = _PACKAGE_DIR / "plans" / "views"
_QUERY_PACKAGES = ("plans", "streaming")
_queries: dict[str, Callable[..., DataFrame]] = {}


def query(function: Query) -> Query:
    """Register a function that takes a session and a data directory as a CLI query under its own name."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def load_equivalent_sql(function: Callable[..., DataFrame]) -> str | None:
    """Load the DuckDB ``.sql`` file next to a query, if any, and prepend the shared views it uses as CTEs."""
    sql_path = Path(function.__code__.co_filename).with_name(f"{function.__name__}.sql")
    if not sql_path.exists():
        return None
    statement = sql_path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the shared views (prefixed ``v_``) that a statement transitively depends on, in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\bv_\w+", statement):
        view_sql = (_VIEWS_DIR / f"{name.removeprefix('v_')}.sql").read_text(
            encoding="utf-8"
        )
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
