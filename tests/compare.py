"""Row-multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0
        if float(v).is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{float(v):.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        return None if pd.isna(ts) else ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8")
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _json_norm(v):
    v = _norm(v)
    if v is None:
        return None
    return json.dumps(json.loads(v), sort_keys=True)


def rows_of(pdf: pd.DataFrame, json_cols=()) -> collections.Counter:
    def norm_row(row):
        return tuple(_json_norm(v) if i in json_cols else _norm(v) for i, v in enumerate(row))
    return collections.Counter(norm_row(row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df, columns, json_cols=()) -> collections.Counter:
    return rows_of(df.select(*columns).toPandas(), json_cols)


def diff(left: collections.Counter, right: collections.Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only spark: {only_l}\nonly oracle: {only_r}"
