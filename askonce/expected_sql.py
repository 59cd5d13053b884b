"""DuckDB reference queries for validating job output on a single machine.

Each query is stored next to its job as ``<job>.sql`` and may use the definitions in ``terms.sql``.
The queries favor clarity over scale and expect each table to be registered as a view of the same name.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_expected_sql() -> dict[str, str]:
    """Return the full reference query for each job that has one, keyed by job name."""
    shared_sql = (_PACKAGE / "terms.sql").read_text("utf-8")
    return {
        file.stem: f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(_PACKAGE.glob("*/**/*.sql"))
    }
