"""Batch jobs for the fleet data.

Each job takes a SparkSession and the input table directory, and returns its main result. Jobs that also
write files take an ``out_dir``, which defaults to a new directory on shared storage. If a result can be
expressed in plain SQL, the equivalent query is stored in ``sql/`` under the job's name.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (.+)$", re.MULTILINE)


def load_job_sql(name: str) -> str:
    """Load a job's equivalent DuckDB query, which reads from views named after the input tables."""
    return expand_sql_includes(
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def expand_sql_includes(statement: str) -> str:
    """Replace directives such as ``-- include: rides, cars`` with the named CTEs from ``sql/shared``."""

    def expand_include(match: re.Match) -> str:
        return ", ".join(
            load_job_sql(f"shared/{name}") for name in match[1].split(", ")
        )

    return _INCLUDE.sub(expand_include, statement)
