"""SQL statements of query results, for checking the DataFrame operators.

Each ``<query>.sql`` file states, in plain SQL over the stored tables
registered as views under their table names, what the query of that name
returns.  Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every statement in this folder."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
