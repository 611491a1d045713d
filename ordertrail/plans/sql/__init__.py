"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the same rows as the job of that name, over
views named after the input tables.  They serve as independent checks of
the Spark jobs on small data.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text().strip()
