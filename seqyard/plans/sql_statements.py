"""SQL restatements (DuckDB dialect) of the jobs whose result plain SQL can state.

Each ``<job>.sql`` beside the job modules restates that job's rules over
views named after the tables, independently of the DataFrame code (string
functions instead of column helpers, window functions instead of the
skew-safe aggregations).  Tests compare every job with its statement.

A statement that builds on the results of other jobs names them in its first
line, ``-- with: <job>, <job>``, and reads them like tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have an SQL restatement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    sql = (_HERE / f"{name}.sql").read_text()
    first, _, body = sql.partition("\n")
    if not first.startswith("-- with: "):
        return sql
    used = first.removeprefix("-- with: ").split(", ")
    return "WITH " + ",\n".join(f"{u} AS ({statement(u)})" for u in used) + f"\nSELECT * FROM ({body})"
