"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("sectors", "crawl_pages", "pdf_fetches", "report_pages", "text_files", "labelled_excerpts",
          "validation_excerpts", "excerpt_vectors")


def duck(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return (1, round(float(v), 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (2, bytes(v).hex())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (6, str(v))


def canon(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables: str, sql: str, float_tol: float = 1e-9):
    cols, expected = duck(tables, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = canon(got), canon(expected)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == 1 and v[0] == 1 and isinstance(u[1], float) and isinstance(v[1], float):
                assert abs(u[1] - v[1]) <= float_tol * max(1.0, abs(v[1])), (x, y)
            else:
                assert u == v, (x, y)
