"""Jobs: each reads the source tables from a folder, runs one study step and returns its result.

Every job is a function ``(spark, folder) -> DataFrame``. Jobs that keep a
table write it below the shared checkpoint folder of the session (see
:mod:`urbansense.plans.workspace`) and return the stored rows.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the source tables."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
