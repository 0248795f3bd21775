"""Order-insensitive comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_columns, got_rows, want_columns, want_rows, rel: float = 1e-9,
                     abs_tol: float = 1e-9, loose=(), loose_rel: float = 1e-6,
                     loose_abs: float = 1e-8) -> None:
    """Same columns, and the same multiset of rows up to the tolerances.

    Columns named in ``loose`` are compared with the looser tolerance and left
    out of the sort key.
    """
    assert list(got_columns) == list(want_columns), (list(got_columns), list(want_columns))
    key_idx = [i for i, c in enumerate(want_columns) if c not in loose]

    def prep(rows):
        rows = [tuple(_norm(v) for v in r) for r in rows]
        return sorted(rows, key=lambda r: _sort_key([r[i] for i in key_idx]))

    g, w = prep(got_rows), prep(want_rows)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for n, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(want_columns, a, b):
            r, t = (loose_rel, loose_abs) if c in loose else (rel, abs_tol)
            assert _close(x, y, r, t), f"row {n} column {c}: {x!r} != {y!r}\n{a}\n{b}"
