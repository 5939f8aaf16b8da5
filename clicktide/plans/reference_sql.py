"""Reference SQL for jobs whose result can be stated as one SQL query.

Each ``sql/<job>.sql`` file computes, in plain DuckDB SQL over the tables
registered as views under their own names, exactly the rows the job must
return.  The tests run both and compare them as multisets; the SQL is a
specification, never an execution path of the library.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return resources.files("clicktide.plans").joinpath("sql", f"{job}.sql").read_text("utf-8")


def jobs_with_reference_sql() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("clicktide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
