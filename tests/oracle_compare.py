import datetime as dt
import decimal
import math
import os

import duckdb

from shopstar.tables import SOURCE_TABLES


def duckdb_views(folder):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows, sql_rows, rel=1e-9):
    """Bag equality of two row lists, floats compared with a relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
