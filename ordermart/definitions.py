"""Reference SQL definitions of the models and reports.

Each package has one `sql/<result>.sql` file per result, written in the DuckDB dialect. These queries specify the
expected output and favour clarity over scalability. The tests validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definitions() -> list[str]:
    return sorted(_load_definitions())


def prepend_ctes(query: str) -> str:
    """Prepend the definitions that `query` depends on as CTEs, producing a single statement over the bronze tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def get_definition_sql(name: str) -> str:
    """Return a single SQL statement that computes the named result from the bronze tables."""
    return prepend_ctes(_load_definitions()[name])
