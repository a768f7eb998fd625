"""Independent DuckDB SQL reference implementations, used by the tests to verify query results.

Each file is named after its query. A first line of ``-- uses: a, b`` declares ``a.sql`` and
``b.sql`` as dependencies, which are included as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query. Exported tables must be registered as views of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _text(name).partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency.strip())
    ] + [name]
