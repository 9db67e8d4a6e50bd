"""Comparison helpers for tests: normalised row multisets and DuckDB views over a data folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("feed_lines", "feeds", "mail_corpus", "runs", "run_logs", "saved_models", "model_terms")


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    return value


def rows(values, places: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, places) for v in row) for row in values), key=repr)


def spark_rows(df, places: int = 6) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()], places)


def duckdb_rows(data_dir: str, sql: str, places: int = 6) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return rows(con.execute(sql).fetchall(), places)
