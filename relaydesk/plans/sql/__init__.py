"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each ``<job>.sql`` file reads the raw tables by name and returns the job's rows; the
tests run it with DuckDB over the same Parquet files and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(job: str) -> str:
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
