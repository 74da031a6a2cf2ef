"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

The statements are deliberately naive: cross joins, self-joins and unbounded windows. They share
no logic with the Spark code, and the tests compare the two. A statement declares its dependencies
on other statements in a ``-- uses:`` line.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Return the statement in ``NAME.sql`` with its dependencies included as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependency_order(name)[:-1]
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_read_sql(name)})"
        if ctes
        else _read_sql(name)
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (files(__name__) / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependency_order(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = header.group(1).split(", ") if header else []
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependency_order(direct_dep)
    ]
    return [*dict.fromkeys(all_deps), name]
