"""Reference SQL definitions, in the DuckDB dialect, that tests compare job results against.

The files live in the ``sql`` directory of each job package and favor clarity over scalability. A ``-- uses:``
directive lists the other files that a query reads as tables, each with an optional ``as`` alias.
"""

import re
from importlib.resources import files

_SQL_PACKAGES = ("marketloom.plans", "marketloom.streaming")
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def _load_sql_definitions() -> dict[str, str]:
    resources = (
        file for package in _SQL_PACKAGES for file in (files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }


def get_definition_names() -> set[str]:
    """Return the names of all jobs and shared steps that have a SQL definition."""
    return set(_load_sql_definitions())


def definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    sql_by_name, ctes = _load_sql_definitions(), {}

    def resolve_dependencies(query_name: str) -> str:
        for dependency in (
            part
            for line in _USES_DIRECTIVE_PATTERN.findall(sql_by_name[query_name])
            for part in line.split(", ")
        ):
            source, _, alias = dependency.partition(" as ")
            ctes.setdefault(alias or source, resolve_dependencies(source))
        return _USES_DIRECTIVE_PATTERN.sub("", sql_by_name[query_name])

    ctes[name] = resolve_dependencies(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
