"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "lockstep" / "plans" / "sql"
TABLES = ["customer_source", "customer_target", "stage_customer", "stage_customer_deleted_rows",
          "customer_batch", "customer_extracts", "claim_snapshots", "claim_class", "customer", "orders"]


def data_dir(sf: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def canon(v):
    """A comparable text form of one value."""
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{v:.9g}"
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return "NULL"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if v is pd.NaT:
        return "NULL"
    return str(v)


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(canon(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    c = Counter(tuple(canon(_py(x)) for x in r) for r in rows)
    return list(df.columns), c


def _py(x):
    from pyspark.sql import Row
    if isinstance(x, Row):
        return {k: _py(v) for k, v in x.asDict().items()}
    if isinstance(x, list):
        return [_py(v) for v in x]
    return x


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    data = rel.fetchall()
    return cols, Counter(tuple(canon(x) for x in r) for r in data)


def diff_report(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets) and column names."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).items())[:limit]
    only_d = list((drows - srows).items())[:limit]
    return (f"rows differ: spark={sum(srows.values())} duckdb={sum(drows.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
