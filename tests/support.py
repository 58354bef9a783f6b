"""Helpers that tests import: the data folder and its tables in DuckDB."""

import os

import duckdb

TABLES = ["products", "customers", "purchases", "reviews", "purchase_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
