"""Fragments for writing the reports' reference SQL (DuckDB dialect).

DuckDB divides decimals in floating point, so exact means and rounding half
away from zero are written in integer arithmetic: a ratio ``a / b`` of
integers is rounded to ``scale`` places as ``sign(a) * ((2|a|10^scale + b) div 2b)``.
"""

from __future__ import annotations

from panelkit.schema import INDICATORS


def round_ratio(a: str, b: str, scale: int, precision: int = 10) -> str:
    """``a / b`` (integers, b >= 0) rounded half away from zero; NULL when b = 0 or a is NULL."""
    f = 10**scale
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = (
        f"CASE WHEN ({b}) = 0 OR ({a}) IS NULL THEN NULL "
        f"WHEN ({a}) >= 0 THEN (2 * CAST({a} AS HUGEINT) * {f} + ({b})) // (2 * ({b})) "
        f"ELSE -((2 * (-CAST({a} AS HUGEINT)) * {f} + ({b})) // (2 * ({b}))) END"
    )
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))"


def cents(x: str, places: int = 2) -> str:
    """A decimal with ``places`` decimals as an integer count of its last unit."""
    return f"CAST(({x}) * {10**places} AS HUGEINT)"


def mean_rounded(x: str, scale: int = 1, places: int = 2) -> str:
    """Exact mean of the non-NULL values of decimal ``x`` rounded half away from zero."""
    return round_ratio(f"SUM({cents(x, places)})", f"{10**places} * COUNT({x})", scale)


def mean_diff_rounded(pos: str, neg: str, scale: int = 1, places: int = 2) -> str:
    """``mean(pos) - mean(neg)`` on exact means, rounded; NULL if either mean is NULL."""
    sp, np_ = f"SUM({cents(pos, places)})", f"COUNT({pos})"
    sn, nn = f"SUM({cents(neg, places)})", f"COUNT({neg})"
    a = f"CASE WHEN {np_} = 0 OR {nn} = 0 THEN NULL ELSE {sp} * {nn} - {sn} * {np_} END"
    b = f"{10**places} * {np_} * {nn}"
    return round_ratio(a, b, scale)


def round_decimal(x: str, places: int, scale: int) -> str:
    """Round a decimal with ``places`` decimals to ``scale`` places, half away from zero."""
    return round_ratio(cents(x, places), str(10**places), scale)


INDICATOR_LIST = ", ".join(INDICATORS)


def long_panel(ids: str = "year, state_name, district_name, district_code") -> str:
    """The panel as one row per row and indicator, NULL values kept (a parenthesised subquery)."""
    parts = [f"SELECT {ids}, '{c}' AS indicator, {c} AS value FROM district_panel" for c in INDICATORS]
    return "(" + " UNION ALL ".join(parts) + ")"
