"""DuckDB statements that state independently what some queries return.

Each ``<query>.sql`` file beside this module computes the same rows as the
query of that name, over the tables registered as views under their names.
They serve as checks of the Spark jobs, not as an execution path.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
