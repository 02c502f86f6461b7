"""Reference SQL queries for validating job results on another engine.

A job that can be expressed in SQL has a `<job name>.sql` file next to its module, in DuckDB's
dialect. The queries read the data directory's tables as views of the same names, and may use the
common table expressions in `plans/shared_views.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources


def portable_sql(job: Callable) -> str | None:
    """Return a self-contained SQL query for the job's result, or None if it has no SQL file."""
    query_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    shared_views_file = resources.files("tillhouse.plans") / "shared_views.sql"
    return f"{shared_views_file.read_text('utf-8')}\nSELECT * FROM (\n{query_file.read_text('utf-8')})"
