"""Where the test tables lie, and a DuckDB runner over them."""

from __future__ import annotations

import os

import duckdb

RAW_TABLES = ("app_logs", "db_changes", "search_requests")


def tables_root() -> str:
    """The folder that holds the table folders, from the environment."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str, sql: str) -> list[tuple]:
    """Run reference SQL over the raw tables of a folder in DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
