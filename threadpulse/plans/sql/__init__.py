"""DuckDB statements of what some queries return, one ``<query>.sql`` file each.

They read views named after the input tables and serve as an independent check
of the Spark queries in ``threadpulse.plans.queries``.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
