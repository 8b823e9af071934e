"""Comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

SOURCE_TABLES = (
    "parcels", "predictions", "airconditioningtype", "architecturalstyletype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype",
    "buildingclasstype",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(rec):
    out = []
    for v in rec:
        if isinstance(v, float) and not math.isnan(v) and not math.isinf(v):
            out.append((1, float(f"{v:.4g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, source_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Spark rows equal the SQL's rows as multisets, floats within ``rel``."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = duck(source_dir).execute(sql)
    exp_cols = [d[0] for d in cur.description]
    exp = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert exp_cols == list(df.columns), (exp_cols, list(df.columns))
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    if Counter(got) == Counter(exp):
        return
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(got, exp) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs SQL {bad[0][1]}"
