"""Comparison helpers for query results."""

import math
from decimal import Decimal


def norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(rel, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in rel.fetchall()), key=repr)
