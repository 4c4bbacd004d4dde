"""Reference SQL definitions for the jobs that produce exact results.

The ``sql`` directories next to the jobs define each result in DuckDB SQL, favoring clarity over
performance. They document the jobs, and the tests compare each job against its definition. A
definition reads the raw line tables and may reference other definitions as tables.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        name for name, path in _find_sql_files().items() if path.parent.name == "sql"
    )


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_find_sql_files()[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(_find_sql_files()[name].read_text())
        if table in _find_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.rglob("*.sql")}
