"""Comparison helpers for query results."""

from __future__ import annotations

import math
from collections import Counter


def keyed(df, key: list[str]) -> dict:
    """Collect a DataFrame into ``{key tuple: value tuple}``, failing on a repeated key."""
    out = {}
    value_cols = [c for c in df.columns if c not in key]
    for r in df.collect():
        k = tuple(r[c] for c in key)
        assert k not in out, f"repeated key {k}"
        out[k] = tuple(r[c] for c in value_cols)
    return out


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(actual: dict, expected: dict) -> None:
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    for k, v in expected.items():
        got = tuple(list(x) if isinstance(x, tuple) else x for x in actual[k])
        v = tuple(list(x) if isinstance(x, tuple) else x for x in v)
        assert len(got) == len(v) and all(_close(a, b) for a, b in zip(got, v)), f"{k}: {got} != {v}"
