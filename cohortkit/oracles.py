"""Access to the DuckDB statements that state what the jobs return."""

from __future__ import annotations

from cohortkit.duckdb_sql import statements


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the input tables, for every job with a statement."""
    return statements()
