"""Reference DuckDB SQL queries that specify the output of each job.

The specs live in the ``sql`` folder next to each package's jobs and favour clarity over speed. Tests compare every job
against its spec, and analysts can read them for exact column definitions. The jobs themselves never run them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDERS = [
    files("product_signals") / package / "sql" for package in ("plans", "streaming")
]


def list_spec_names() -> list[str]:
    """Return the names of all specs, including those used only as subqueries of others."""
    return sorted(
        file.name.removesuffix(".sql")
        for folder in _SQL_FOLDERS
        for file in folder.iterdir()
    )


def load_spec_sql(name: str) -> str:
    """Load a spec's SQL with its references expanded. The query expects views named after the tables."""
    for folder in _SQL_FOLDERS:
        if (folder / f"{name}.sql").is_file():
            return expand_spec_references(
                (folder / f"{name}.sql").read_text(encoding="utf-8")
            )
    raise KeyError(f"no SQL statement is named {name}")


def expand_spec_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named spec as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec_sql(match[1])})", sql)
