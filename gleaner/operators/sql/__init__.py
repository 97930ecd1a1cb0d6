"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads views named like the tables.  The tests run
it with DuckDB over the same Parquet files and compare it with the Spark
query.  Patterns spell out Unicode whitespace and word classes, since
DuckDB's ``\\s`` and ``\\w`` are ASCII-only.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
