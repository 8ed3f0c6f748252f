"""Reference SQL of the jobs, stated independently of the Spark plans.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what the job
of the same name returns, over the raw tables registered as views under their
own names.  A file may start with ``-- uses: a, b``; those statements are then
made available as common table expressions named ``a`` and ``b``.  Tests run
both sides on small tables and compare the rows.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for d in _deps(name):
        if d not in seen:
            _ordered_deps(d, seen)
            seen.append(d)
    return seen


def reference_sql(name: str) -> str:
    """Self-contained SQL of ``name`` with its dependencies inlined as CTEs."""
    deps = _ordered_deps(name, [])
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes},\n_result AS (\n{body}\n)\nSELECT * FROM _result"
