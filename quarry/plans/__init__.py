"""Jobs over a warehouse folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet folder per table (``quotes.parquet``, ...).
Reference SQL that states what a job returns sits beside it as a ``.sql``
file of the same name, written for DuckDB over views of the same tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs under ``name``."""
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
