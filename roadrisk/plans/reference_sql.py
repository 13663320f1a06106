"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file reads the raw tables as views named after them
(``trip_points``, ``trip_labels``, ...). The test suite runs both the Spark
query and its reference SQL over the same files and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file shipped."""
    folder = resources.files("roadrisk.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
