"""Reference SQL queries for jobs with exact results.

The queries target DuckDB and favour clarity over speed. Tests compare each job's output with its
query, which is named after the job and stored in the ``sql`` directory next to the job's module.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "sources" / "sql" / "shared_views.sql"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has a reference query. Estimates and trained models have none."""
    return _get_sql_path(job).exists()


def sql_definition(job: Callable) -> str:
    """Return a self-contained query that computes the job's result from the source tables."""
    return with_shared_views(_get_sql_path(job).read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the shared views, such as ``sales`` and ``gold``, to a query."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )
