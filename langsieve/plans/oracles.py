"""Reference SQL for queries whose result plain SQL can state.

Each ``<name>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their own names. Tests run the Spark query
and the SQL on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the sql folder."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
