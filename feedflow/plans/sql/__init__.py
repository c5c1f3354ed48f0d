"""Expected-result SQL (DuckDB) stating what the batch and streaming queries return.

Each file computes one result straight from the data folder's tables,
registered as views under their table names, with DuckDB's own JSON and date
functions, so it shares no logic with the Spark jobs. The tests compare each
query with its file.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every expected-result SQL file, without its extension."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
