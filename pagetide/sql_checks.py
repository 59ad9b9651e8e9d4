"""Independent DuckDB SQL reference queries for validating job results on sample data.

A job's query is stored at ``sql/<job>.sql`` in the job's package and reads the input tables as views.
A ``$name`` placeholder expands to the shared subquery ``plans/sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_checked_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load(job_name: str) -> str:
    """Load a job's reference query with its shared subqueries inlined."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{job_name}.sql")
    return _expand_sql_template(path)


def _expand_sql_template(path: Path) -> str:
    shared_dir = _PACKAGE_DIR / "plans" / "sql" / "shared"
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{_expand_sql_template(shared_dir / f'{match[1]}.sql')})",
        path.read_text("utf-8"),
    )
