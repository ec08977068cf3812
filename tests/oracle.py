"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["messages", "channel_registry", "products", "discovered", "calls", "model_prices", "receipts",
          "run_calls", "landings", "product_vectors", "post_vectors"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, int):
        return v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_date(v):
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    return pd.Timestamp(v).date().isoformat()


def rows(df: pd.DataFrame, columns: list[str], dates: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_as_date(v) if c in dates else _norm_value(v) for c, v in zip(columns, rec)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base: str, sql: str) -> int:
    """Assert the Spark DataFrame holds exactly the rows of the DuckDB statement."""
    got = spark_df.toPandas()
    want = duck(base, sql)
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    g, w = rows(got, columns, dates), rows(want, columns, dates)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in duckdb: {sorted(ws - gs, key=str)[:5]}"
        )
    return len(g)
