"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over views named
after the input tables (aug_train, aug_test, movies, ratings), exactly the rows
its Spark job returns.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("enrollsight.plans").joinpath("sql", f"{job}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("enrollsight.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
