"""Independent SQL statements of what the queries return, for checking them.

Each ``<name>.sql`` beside the plans states one query's result in plain SQL
over the input tables (``inspections``, ``count_responses``,
``page_responses``, ``panel_requests``) as named views, written for DuckDB.
A file may start with ``-- uses: a, b`` to build on other statements; they
are then prepended as common table expressions in the listed order.  A file
marked ``-- part:`` is only a building block, not a query of its own.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _header(text: str) -> list[str]:
    lines = []
    for line in text.lstrip().splitlines():
        if not line.startswith("--"):
            break
        lines.append(line)
    return lines


def _uses(text: str) -> list[str]:
    for line in _header(text):
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _is_part(text: str) -> bool:
    return any(line.startswith("-- part:") for line in _header(text))


def _strip(text: str) -> str:
    return text.strip().rstrip(";")


@cache
def oracle_sql_for(name: str) -> str:
    """The complete statement for one query, with its dependencies inlined."""
    text = _raw(name)
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            visit(dep)
            if dep not in order:
                order.append(dep)

    visit(name)
    if not order:
        return _strip(text)
    ctes = ",\n".join(f"{dep} AS (\n{_strip(_raw(dep))}\n)" for dep in order)
    return f"WITH {ctes}\n{_strip(text)}"


def oracle_queries() -> dict[str, str]:
    """Every statement in the folder, keyed by query name."""
    return {p.stem: oracle_sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not _is_part(p.read_text())}
