"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the input tables as views named after them
(offer_parts, clips, blobs, delete_requests, search_queries) and returns the
rows the job of the same name returns. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
