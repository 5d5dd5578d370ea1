"""SQL statements of what reports return.

Each report whose result can be stated in SQL keeps that statement in a ``.sql``
file named after the report, beside the report's module. It reads the raw tables by
their names, in DuckDB's dialect.
"""

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every expected-result statement of the package, by report name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def read_sql(name: str) -> str:
    return sql_files()[name].read_text()
