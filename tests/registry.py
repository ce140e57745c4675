"""Queries that have a SQL statement of their result, found by the ``*_SQL`` naming rule."""

from __future__ import annotations

from galleria import jobs
from galleria.plans import artists, cleanup, hours, labels, museums, prices, report, styles, subjects
from galleria.streaming import clean as stream_clean
from galleria.streaming import jobs as stream_jobs

MODULES = (cleanup, museums, artists, styles, subjects, hours, prices, labels, report, stream_clean, jobs)
HELPERS = {"CLEAN_TABLES_SQL"}


def sql_statements() -> dict[str, str]:
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name not in HELPERS and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


def job_for(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)
