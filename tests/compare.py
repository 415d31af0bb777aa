"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(actual, expected, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats to ``digits`` decimals or ``rel``."""
    a = sorted((_norm(tuple(r), digits) for r in actual), key=_key)
    e = sorted((_norm(tuple(r), digits) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        if not _close(x, y, rel):
            return False, f"row {x} != expected {y}"
    return True, ""


def _close(x, y, rel) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y)) + 1e-6
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y
