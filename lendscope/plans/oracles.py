"""Independent DuckDB SQL stating what several queries return.

Each statement reads views named after the tables. Tests run them over the
same Parquet files and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
