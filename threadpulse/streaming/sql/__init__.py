"""DuckDB statements of the final tables of the streaming queries, one file each.

After the whole stream has arrived, each table equals a batch computation over the
input tables, which these statements spell out.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
