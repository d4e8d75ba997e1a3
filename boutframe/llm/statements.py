"""Reference DuckDB queries for the corpus jobs that can be expressed in SQL. Tests check each job against its query."""

from importlib.resources import files

EXACT_DUPLICATES_SQL = (files(__package__) / "sql" / "exact_duplicates.sql").read_text(
    "utf-8"
)
ARCHIVED_PAGES_SQL = (files(__package__) / "sql" / "archived_pages.sql").read_text(
    "utf-8"
)
