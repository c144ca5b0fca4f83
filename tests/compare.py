"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime.combine(v, datetime.time())
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, cols: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    cols = cols or list(spark_df.columns)
    got = sorted(_rows(spark_df.toPandas(), cols), key=_key)
    exp = sorted(_rows(expected, cols), key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"row differs:\n spark {g}\n  want {e}"


def assert_matches_sql(spark_df, sql: str, root: str, **kw) -> None:
    assert_same_rows(spark_df, duck_frame(sql, root), **kw)
