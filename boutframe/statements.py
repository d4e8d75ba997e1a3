"""Reference queries for the jobs that can be expressed in SQL, in DuckDB's dialect, over views named after the inputs.

The SQL files live alongside the jobs. They define each job's expected output without regard for scale, and the tests
check each job against its query. ``{{name}}`` inlines another statement as a subquery.
"""

import re
from importlib.resources import files


def _read_sql_sources() -> dict[str, str]:
    folders = (files("boutframe.jobs") / "sql", files("boutframe.streaming") / "sql")
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def load_statements() -> dict[str, str]:
    """Return the SQL statements with all placeholders expanded, keyed by job name."""
    sources = _read_sql_sources()

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", sources[name]
        )

    return {name: expand(name) for name in sorted(sources)}
