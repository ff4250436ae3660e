"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each ``<name>.sql`` file is a complete query over the raw tables registered as
views under their table names. Files starting with ``_`` are shared common
table expressions, spliced in with ``{name}`` placeholders. The SQL is an
independent statement of the result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in _HERE.glob("_*.sql")}


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared fragments spliced in."""
    text = (_HERE / f"{name}.sql").read_text()
    frags = _fragments()
    for _ in range(3):
        for key, frag in frags.items():
            text = text.replace("{" + key + "}", frag)
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
