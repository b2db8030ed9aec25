"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Each ``<query>.sql`` file beside this module reads the raw tables registered
as views under their names.  The tests run it in DuckDB and compare the rows
with the Spark job's result.  Text comparisons ignore case, accents and
trailing spaces with ``lower(strip_accents(rtrim(...)))``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a reference statement."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
