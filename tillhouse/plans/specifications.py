"""Reference SQL for the named queries, run in DuckDB against the same input tables.

The statements favour clarity over speed and share no code with the jobs, which makes them an
independent check. `shared_terms.sql` defines the views available to all statements.
"""

from __future__ import annotations

from pathlib import Path

SPECIFICATIONS_DIR = Path(__file__).parent


def inline_shared_sql(statement: str) -> str:
    """Prepend the shared SQL definitions to make the statement a self-contained query."""
    shared_sql = (SPECIFICATIONS_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def load_specifications(directory: Path = SPECIFICATIONS_DIR) -> dict[str, str]:
    """Load the reference SQL from the subdirectories of `directory`, keyed by query name."""
    return {
        path.stem: inline_shared_sql(path.read_text(encoding="utf-8"))
        for path in sorted(directory.glob("*/*.sql"))
    }
