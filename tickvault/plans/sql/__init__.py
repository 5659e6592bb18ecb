"""Reference SQL for the read-only queries, in DuckDB's dialect.

Each ``<query>.sql`` file states what one query returns, over the landing-zone
tables registered as views under their own names.  The tests run it with
DuckDB and compare the result with the Spark query's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
