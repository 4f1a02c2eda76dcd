"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("logon_events", "event_xml", "geo_prefixes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, str, bytes)) and not hasattr(v, "tolist") and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec)] += 1
    return out


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    cols = list(got.columns)
    if sorted(cols) != sorted(exp.columns):
        return False, f"columns differ: {cols} vs {list(exp.columns)}"
    g, e = rows(got, cols), rows(exp, cols)
    if g == e:
        return True, f"{sum(g.values())} rows"
    only_g = list((g - e).items())[:3]
    only_e = list((e - g).items())[:3]
    return False, f"spark {sum(g.values())} vs duck {sum(e.values())}; only spark {only_g}; only duck {only_e}"
