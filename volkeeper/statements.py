"""Reference SQL defining the expected output of each exact job under the default settings.

The statements target DuckDB, are not optimized for scale, and live in an ``sql`` folder next to
the jobs. Tests compare job output against them. ``$name`` in a statement expands to the statement
of that name, or to a fragment in ``sql/shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_JOB_FOLDERS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")


def load_statement(name: str) -> str:
    """Load a statement or shared fragment with its includes expanded."""
    return _expand_includes(next(_PACKAGE.rglob(f"{name}.sql")))


def load_statements(folder: Path) -> dict[str, str]:
    """Load all statements in a folder, keyed by file stem."""
    return {path.stem: _expand_includes(path) for path in sorted(folder.glob("*.sql"))}


def load_all_statements() -> dict[str, str]:
    """Load the reference statement of every job that has one, keyed by job name."""
    return {
        name: sql
        for folder in _JOB_FOLDERS
        for name, sql in load_statements(folder).items()
    }


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_statement(match[1])})", text)
