"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<query>.sql`` file reads the input tables registered as views under
their own names and is written in the plain form (whole-table windows, cross
joins with the threshold lists) so it checks the distributed operators
independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
