"""DuckDB statements stating what some jobs return, used as independent checks.

Each query lives in ``sql/<name>.sql`` and may use two shared common table
expressions from ``sql/flights_cte.sql``: ``flights`` (the typed flights
derived from ``flight_records``) and ``days`` (distinct flight dates with
their hash bucket).  Input tables are referenced by their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """The complete DuckDB statement for a job: shared CTEs, then its query."""
    cte = (SQL_DIR / "flights_cte.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {cte},\n{body[4:].lstrip()}"
    return f"WITH {cte}\n{body}"
