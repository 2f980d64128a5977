"""Comparison of Spark results with rows from another engine, tolerant of float rounding."""

from __future__ import annotations

import math


def _key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else (str(v) if v is not None else ""))
                 for v in row)


def same_rows(got, expected, rel=1e-7) -> tuple[bool, str]:
    got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if len(got) != len(expected):
        return False, f"{len(got)} rows against {len(expected)}"
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return False, f"{g} against {e}"
                elif not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{g} against {e}"
            elif a != b:
                return False, f"{g} against {e}"
    return True, ""
