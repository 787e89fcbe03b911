"""Feature tables and published datasets.

Some datasets have a DuckDB statement beside their code (``<name>.sql``) that
states the same result over the raw feeds; the test suite runs both and
compares them.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def statement(name: str, **params) -> str:
    """The SQL statement ``<name>.sql`` of this folder, with ``$param`` placeholders filled."""
    text = (_HERE / f"{name}.sql").read_text()
    return Template(text).safe_substitute(**params) if params else text


def statements() -> list[str]:
    """Names of the statements available in this folder."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
