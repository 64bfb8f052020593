"""Applications built from the operators, and topic health reports.

``sql/`` holds reference SQL (DuckDB dialect) for the jobs whose result can be
stated as a query over the exported tables; the test suite runs each one and
compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL of the job ``name`` over tables registered under their
    own names (``input_a`` ... ``wire_log``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
