"""DuckDB reference SQL for queries whose result SQL can state.

Each ``<query>.sql`` file here computes, over the stored tables registered as
views under their own names, what the query of the same name returns.  The
tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str = __package__) -> dict[str, str]:
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
