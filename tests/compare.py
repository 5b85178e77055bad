"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["endpoints", "handshakes", "observations", "audit_results"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, date):
        return v.isoformat()
    return v


def _key(row) -> str:
    return json.dumps([_norm(x) for x in row], sort_keys=True, default=str)


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(_key(tuple(r)) for r in rows)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, Counter(_key(r) for r in rows)


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).elements())[:5]
        only_d = list((d_rows - s_rows).elements())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} spark rows vs {sum(d_rows.values())} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
