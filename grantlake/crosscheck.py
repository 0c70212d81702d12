"""Simple reference queries in DuckDB SQL for cross-checking job results.

Each query is stored next to its job as ``<name>.sql`` and reads the input tables by name. A
``-- uses: a, b`` line declares dependencies on other queries, which become available as relations.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Return the named query with its transitive dependencies as common table expressions."""
    sql_files = {
        path.stem: path
        for folder in (_SQL_DIR, *extra_dirs)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        statement = sql_files[relation].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(statement):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, f"{relation} AS (\n{statement})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
