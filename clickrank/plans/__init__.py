"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

Next to a job's module lie ``.sql`` files with the same result stated in plain SQL over the
raw tables (``search_log``, ``search_requests``, ``tuning_grid``, ``feature_vocab``), written
for DuckDB so a second engine can cross-check the Spark plan. :func:`job_sql` loads them.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL statement of job ``name`` from ``clickrank/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def job_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
