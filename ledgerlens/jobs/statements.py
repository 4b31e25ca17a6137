"""Reference DuckDB queries that define the expected output of the jobs."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_job_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the statement from each ``<job>.sql`` file in ``folder``, keyed by job name.

    A ``{{name}}`` placeholder expands to the contents of ``sql/<name>.sql``.
    """
    return {path.stem: _expand_includes(path) for path in sorted(folder.glob("*.sql"))}


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"\{\{([\w/]+)\}\}",
        lambda match: _expand_includes(SQL_FOLDER / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8").strip(),
    )
