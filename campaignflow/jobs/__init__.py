"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, folder)`` plus keyword parameters with
defaults, reads the tables it needs from ``folder`` and returns the result
DataFrame.  Reference SQL for the jobs whose result can be stated exactly
lies in ``sql/`` under the job's name (DuckDB dialect, tables as views).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
