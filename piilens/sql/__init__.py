"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it checks and reads the job's tables as
views named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
