"""Equivalent DuckDB SQL queries for many of the jobs. Each file is named after its job."""

from __future__ import annotations

from importlib import resources


def load_job_sql(job: str) -> str:
    """Return a job's SQL query, which expects each input table to be registered as a view of the same name."""
    return (
        resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
    )


def list_sql_jobs() -> list[str]:
    filenames = (entry.name for entry in resources.files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
