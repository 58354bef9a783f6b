"""Row-set comparison of a Spark result with an oracle result."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(rel):
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff_rows(spark_df, duck_rel, limit: int = 5):
    """Return a list of human-readable differences (empty when equal)."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(duck_rel)
    if sc != dc:
        return [f"columns differ: {sc} vs {dc}"]
    if len(sr) != len(dr):
        return [f"row counts differ: spark {len(sr)} vs oracle {len(dr)}"]
    sr.sort(key=_sort_key)
    dr.sort(key=_sort_key)
    out = []
    for a, b in zip(sr, dr):
        bad = [(c, x, y) for c, x, y in zip(sc, a, b) if not same_value(x, y)]
        if bad:
            out.append(bad)
            if len(out) >= limit:
                break
    return out
