"""Reference SQL definitions for the exact (non-approximate) queries.

Each package stores its definitions in its ``sql`` directory, as DuckDB SQL over views named after the raw tables.
They are written for clarity rather than scale, and the tests validate the Spark jobs against them. A file
declares its dependencies in a ``-- uses:`` line.
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> Iterator[str]:
    for line in _USES_PATTERN.findall(sql_by_name[name]):
        for dependency in line.split(", "):
            yield from _resolve_dependencies(dependency, sql_by_name)
    yield name


def load_sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Map each SQL file's stem to a self-contained query with its dependencies inlined as CTEs."""
    sql_paths = (
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(_resolve_dependencies(name, sql_by_name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
