"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import numbers
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{tables_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = str(ts)
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, (float, decimal.Decimal)):
        f = round(float(v), 6)
        return int(f) if f == int(f) else f
    if isinstance(v, numbers.Integral):
        return int(v)
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql: str):
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    a, b = rows(got), rows(exp)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    assert a == b, f"first differences: {sorted(set(a) - set(b))[:3]} vs {sorted(set(b) - set(a))[:3]}"
