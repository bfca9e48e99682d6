"""Expected-result SQL (DuckDB dialect) for jobs whose output a SQL statement can state exactly.

The statements live as ``.sql`` files beside the operator modules and read the
raw tables as views named after them.  Tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
