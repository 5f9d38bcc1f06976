"""Independent SQL statements of what the exact jobs return, written apart from the Spark plans.

Each `<name>.sql` file is one SELECT over the raw tables (registered as views
under their own names) and over other relations of this folder, named by
their file names. `statement(name)` inlines the relations a query needs as a
WITH clause, dependencies first. The SQL is plain ANSI-style SQL as DuckDB
runs it; the tests compare each Spark job with the result of its statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(_HERE.glob("*.sql"))}


def _deps(name: str, bodies: dict[str, str]) -> list[str]:
    found = set(re.findall(r"[a-z_][a-z0-9_]*", bodies[name]))
    return [d for d in bodies if d != name and d in found]


def statement(name: str) -> str:
    """The full SQL of one relation, with every relation it uses inlined."""
    bodies = _bodies()
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, bodies):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    if not order:
        return bodies[name]
    ctes = ",\n".join(f"{d} AS (\n{bodies[d]}\n)" for d in order)
    return f"WITH {ctes}\n{bodies[name]}"


def statements() -> dict[str, str]:
    """Every relation of this folder that is a registered query, by name."""
    return {n: statement(n) for n in _bodies() if not n.startswith("_")}
