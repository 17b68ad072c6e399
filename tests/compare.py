"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("credit_train", "credit_test", "applications", "gbm_nodes", "glm_coefficients")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, con, sql, digits=6):
    cols = spark_df.columns
    ours = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    theirs = rows_of([dict(zip(names, r)) for r in res.fetchall()], cols, digits)
    return ours, theirs
