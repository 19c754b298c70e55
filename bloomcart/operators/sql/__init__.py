"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job, used to
check the Spark jobs over the same tables."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
