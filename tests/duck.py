"""DuckDB over the same Parquet tables, for reference results in tests."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "applications", "form_posts", "accept_bodies", "temp_files", "place_lookups",
    "page_views", "industry_codes", "form_fields",
)


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(tables_dir: str, sql: str):
    con = connect(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
