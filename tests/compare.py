"""Order-free comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def close(a, b, rel: float = 1e-9, abs_: float = 1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both row sets match one to one after sorting (floats close)."""
    lrows, rrows = normalise(left, 6), normalise(right, 6)
    if len(lrows) != len(rrows):
        return False, f"{len(lrows)} rows vs {len(rrows)}"
    raw_l = sorted((tuple(_norm(v, 17) for v in r) for r in left), key=lambda r: repr(_norm(r, 6)))
    raw_r = sorted((tuple(_norm(v, 17) for v in r) for r in right), key=lambda r: repr(_norm(r, 6)))
    for a, b in zip(raw_l, raw_r):
        if not close(tuple(a), tuple(b), rel):
            return False, f"{a!r} != {b!r}"
    return True, ""
