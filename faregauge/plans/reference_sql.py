"""Reference results in DuckDB SQL, used to test the Spark jobs.

Each ``<job>.sql`` beside this module is one SELECT over the raw tables
(registered as views under their table names) and the shared batch-layer
definitions in ``batch_layer.sql``.  Only jobs whose result SQL can state
exactly have one; approximate sketches and streaming jobs are tested
against brute-force or round-trip checks instead.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "batch_layer"
_MESSAGES = "messages"


def _lines(name: str) -> list[str]:
    return (_HERE / f"{name}.sql").read_text().splitlines()


def _body(name: str) -> str:
    return "\n".join(line for line in _lines(name) if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in (_SHARED, _MESSAGES))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``.

    Queries over messages or submissions start with ``-- uses: messages``
    and get those shared definitions too.
    """
    shared = _body(_SHARED)
    if _lines(name)[0].strip() == f"-- uses: {_MESSAGES}":
        shared = f"{shared},\n{_body(_MESSAGES)}"
    return f"WITH {shared}\n{_body(name)}"
