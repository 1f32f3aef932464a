"""Reference SQL implementations of the queries, in DuckDB's dialect.

The statements live in the ``sql`` folder next to the code they describe and are written for clarity, not scale.
Tests compare each query with its reference SQL. A ``-- uses: a, b`` line makes other files available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as one statement over views named after the landed tables."""
    statements: dict[str, str] = {}
    _collect_with_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> None:
    """Add a file's SQL to ``statements`` after recursively adding its dependencies."""
    if name in statements:
        return
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, statements)
    statements[name] = sql
