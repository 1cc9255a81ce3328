"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("concept", "concept_ancestor", "concept_relationship", "person", "observation_period",
          "condition_occurrence", "drug_exposure", "note_metadata", "note_text",
          "death")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal("0.01"))))
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("int", value)
    if isinstance(value, float):
        return ("float", f"{value:.9g}")
    return ("v", value)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return bag(con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return (f"spark rows {sum(left.values())}, sql rows {sum(right.values())}; "
            f"only in spark {only_left}; only in sql {only_right}")
