"""Compare a Spark result with the same question asked of DuckDB in SQL.

Both sides are brought to pandas, doubles rounded to a relative tolerance,
arrays turned into tuples, and rows sorted on every column, so the comparison
is independent of partitioning and row order.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "site_cells",
    "weekly_counters",
    "hourly_counters",
    "device_counts",
    "subscriber_months",
    "bot_events",
    "settlements",
    "candidate_sites",
    "unit_prices",
    "upgrade_costs",
    "quality_rules",
]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(pdf: pd.DataFrame, columns: list[str], digits: int = 9, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    """Rows with values normalised and rounded, sorted on every column."""
    return sorted(normalise_unsorted(pdf, columns, digits, json_cols), key=_sort_key)


def normalise_unsorted(pdf: pd.DataFrame, columns: list[str], digits: int = 9, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out = []
        for name, v in zip(columns, rec):
            if name in json_cols and v is not None:
                v = json.loads(v)
            if hasattr(v, "tolist") and not isinstance(v, (str, bytes, float, int)):
                v = v.tolist()
            if v is not None and not isinstance(v, (list, tuple, dict, str)) and pd.isna(v):
                v = None
            out.append(_norm(v, digits))
        rows.append(tuple(out))
    return rows


def close(x, y, rel: float = 1e-9) -> bool:
    """Equal, with floats equal within a relative tolerance, element by element."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, data_dir: str, sql: str, json_cols: tuple[str, ...] = ()) -> int:
    """Assert that the Spark DataFrame and the SQL return the same rows; return the row count.

    Rows are sorted on values rounded to six significant digits and then
    compared with a relative tolerance of 1e-9, so summation order does not matter.
    """
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = run_sql(data_dir, sql)
    assert list(want.columns) == columns, f"columns differ: {list(want.columns)} vs {columns}"
    a = _ordered(got, columns, json_cols)
    b = _ordered(want, columns, json_cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y), f"first differing row:\n spark {x}\n sql   {y}"
    return len(a)


def _ordered(pdf: pd.DataFrame, columns: list[str], json_cols) -> list[tuple]:
    """Rows at full precision, ordered by their coarsely rounded form, then by themselves."""
    coarse = normalise_unsorted(pdf, columns, 6, json_cols)
    fine = normalise_unsorted(pdf, columns, 15, json_cols)
    order = sorted(range(len(fine)), key=lambda i: (_sort_key(coarse[i]), _sort_key(fine[i])))
    return [fine[i] for i in order]


def _sort_key(r: tuple):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r)
