"""Compare a Spark result with SQL of the expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["tweets", "review_files", "sentence_lines", "corpus_rows", "stream_lines",
          "prediction_log", "audited_log"]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = run_sql(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = [tuple(_norm(v, digits) for v in r) for r in s_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).items())[:5]
        only_b = list((cb - ca).items())[:5]
        assert ca == cb, f"spark only: {only_a}\nsql only: {only_b}"
    return len(a)
