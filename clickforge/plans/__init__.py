"""Jobs of the pipeline: each takes a SparkSession and the folder holding the raw tables.

Many jobs also have reference SQL (``sql/<job>.sql``) that states the same result for
DuckDB over the raw tables registered as views under their own names; the tests
compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, keyed by job name."""
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
