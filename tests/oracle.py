"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import struct
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, is_float: bool = False):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if is_float:
            return struct.unpack("f", struct.pack("f", v))[0]
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "float"}
    cols = df.columns
    rows = [tuple(_norm(r[c], c in float_cols) for c in cols) for r in df.collect()]
    return cols, rows


def compare(spark_df, folder: str, sql: str) -> str | None:
    """None when both sides hold the same multiset of rows under the same column names."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_raw = duckdb_rows(folder, sql)
    float_idx = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "float"}
    d_rows = [tuple(_norm(v, i in float_idx) for i, v in enumerate(r)) for r in d_raw]
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        return f"rows differ ({len(s_rows)} vs {len(d_rows)}): spark only {only_s}; duckdb only {only_d}"
    return None
