"""Helpers to compare Spark results with expected results stated in DuckDB SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("feed_lines", "posts", "hashtags", "keyword_rules", "stop_words")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only expected: {only_b}"
