"""Load the reference SQL queries that define what the jobs compute.

Each job with an exact result has a DuckDB query of the same name next to its code. The jobs never run
these queries; they document the expected result, and the tests compare the two.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(path.parent / match[1]),
        path.read_text(encoding="utf-8"),
    )


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL query."""
    return _get_sql_path(job).exists()


def load_sql(job: Callable) -> str:
    """Load the job's query, replacing each ``-- include: file`` line with that file's contents."""
    return _expand_includes(_get_sql_path(job))
