"""Comparison helpers: run expected-result SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "users", "questions", "replies", "question_follows", "question_likes", "user_saves", "question_saves",
    "reply_saves", "question_imports", "reply_imports", "link_appends",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, expected: list[tuple], ordered: bool = False) -> None:
    got = rows_of(spark_df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
