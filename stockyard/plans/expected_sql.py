"""Expected results of the reports as plain SQL, to check them with an independent engine.

Each report with a fixed answer has a ``sql/<report>.sql`` file holding its
final SELECT; ``sql/star_schema.sql`` defines the dimensions, fact and views
it selects from, over the raw tables registered under their own names.
The statements are written for DuckDB and are used by the test suite.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "star_schema"


@cache
def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_names() -> list[str]:
    """Reports that have expected-result SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def expected_sql(name: str) -> str:
    """The complete statement of one report: shared definitions, then its SELECT."""
    return with_star_schema(_read(name))


def with_star_schema(body: str) -> str:
    """Prefix a SELECT (which may start with its own WITH) by the shared definitions."""
    shared = "\n".join(line for line in _read(_SHARED).splitlines() if not line.startswith("--"))
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
