"""DuckDB SQL reference implementations of the exact queries, used by tests to verify results.

Each file is in a ``sql`` directory next to the code it checks and is named after what it computes.
The queries favour readability over scalability. A file declares dependencies on other files with
lines such as ``-- uses: a, b AS c``, where the alias ``c`` may shadow an input table.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def check_sql(name: str) -> str:
    """Return the SQL for ``name`` over the input tables, with dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    deps = [
        entry.split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not deps:
        return sql
    ctes = ",\n".join(f"{dep[-1]} AS (\n{check_sql(dep[0])})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def all_check_sql() -> dict[str, str]:
    """Return all reference queries, keyed by name."""
    return {name: check_sql(name) for name in _find_sql_files()}
