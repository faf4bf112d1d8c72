"""End-to-end jobs, one function per report.

Each report has a DataFrame-level function (inputs in, result out) and a
``*_from_tables`` wrapper that reads the inputs from a folder of Parquet
tables.  Where plain SQL can state a report's result, the folder ``sql/``
holds that statement (DuckDB dialect, over views named after the tables); the
test suite runs it as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating report ``name``'s result."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
