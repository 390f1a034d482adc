"""Row comparison helpers: query results against reference SQL run in DuckDB.

Test data lives under the folder named by the TEST_DATA_DIR environment
variable, which holds one folder per scale (sf0.001, sf0.01, sf0.1, odd).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, root: str, tables: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    names = tables or sorted(f[:-8] for f in os.listdir(root) if f.endswith(".parquet"))
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str, rel: float = 1e-9):
    """The DataFrame and the reference SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted, d_sorted = sorted(s_rows, key=sort_key), sorted(d_rows, key=sort_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not close(a, b, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
