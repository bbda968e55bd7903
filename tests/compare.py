"""Helpers to compare Spark results with Python-computed expectations as multisets."""

from __future__ import annotations

import json
import math
from collections import Counter


def _norm(v, digits: int = 12):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [{c: r[c] for c in columns} for r in df.select(*columns).collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], columns: list[str]):
    a = Counter(tuple(_norm(r.get(c)) for c in columns) for r in actual)
    e = Counter(tuple(_norm(r.get(c)) for c in columns) for r in expected)
    missing, extra = e - a, a - e
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f"missing sample: {list(missing)[:3]}\nextra sample: {list(extra)[:3]}")


def geometry_close(a: str | None, b: dict | None, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    ga = json.loads(a)

    def close(x, y):
        if isinstance(x, list):
            return isinstance(y, list) and len(x) == len(y) and all(close(p, q) for p, q in zip(x, y))
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)

    return ga["type"] == b["type"] and close(ga["coordinates"], b["coordinates"])


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by floating-point rounding."""
    extra = Counter(extra)
    left = Counter()
    for row, n in missing.items():
        for _ in range(n):
            hit = next((x for x in extra if extra[x] > 0 and _close(row, x)), None)
            if hit is None:
                left[row] += 1
            else:
                extra[hit] -= 1
    return left, +extra
