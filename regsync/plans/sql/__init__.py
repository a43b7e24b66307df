"""SQL statements that state what some jobs compute, used to test them.

Each file is standard SQL over the source tables registered as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``name.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
