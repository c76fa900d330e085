"""Exact decimal arithmetic, rounding, bands and scores as Spark expressions.

Indicators are ``DECIMAL(9,2)``.  Means are taken as ``sum / count`` on
decimals, which Spark carries to 21 decimal places, so rounding them to one
or two places is exact: the distance of a mean from a rounding boundary is at
least ``1 / (100 * n)``.  ``round`` on a decimal rounds half away from zero.
Python floats never enter an expression; weights are ``Decimal`` literals.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c: ColumnOrName, scale: int, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` places, typed ``DECIMAL(precision, scale)``."""
    return F.round(_col(c), scale).cast(DecimalType(precision, scale))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of the non-NULL values as an exact decimal; NULL when there are none."""
    col = _col(c)
    return F.try_divide(F.sum(col), F.count(col))


def rounded_mean(c: ColumnOrName, scale: int = 1) -> Column:
    """Exact mean rounded half away from zero."""
    return rounded(exact_mean(c), scale)


def signed_gain(base: ColumnOrName, current: ColumnOrName, higher_is_better: bool | Column = True) -> Column:
    """Change from base to current, signed so that a positive value is better.

    ``higher_is_better`` may be a constant or a boolean column (for example
    ``polarity = 'higher'`` joined from the indicator catalog).
    """
    b, c = _col(base), _col(current)
    if isinstance(higher_is_better, Column):
        return F.when(higher_is_better, c - b).otherwise(b - c)
    return c - b if higher_is_better else b - c


def weighted_sum(weights: Mapping[str, Decimal], fill: Decimal | int | None = 0) -> Column:
    """Row-wise weighted sum; NULL cells count as ``fill``; weights are not renormalised."""
    terms = []
    for name, w in weights.items():
        cell = F.col(name) if fill is None else F.coalesce(F.col(name), F.lit(Decimal(fill)))
        terms.append(cell * F.lit(Decimal(w)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def band(c: ColumnOrName, edges: Sequence[Decimal | int], labels: Sequence[str]) -> Column:
    """First-match banding: ``x < edges[0]`` gets ``labels[0]`` ... else the last label.

    An edge value itself goes to the higher band; NULL gives NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    x = _col(c)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        expr = F.when(x < F.lit(Decimal(edge)), label) if expr is None else expr.when(x < F.lit(Decimal(edge)), label)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


_OPS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def threshold_count(rules: Iterable[tuple[str, str, Decimal | int]]) -> Column:
    """Number of rules ``(column, op, threshold)`` that hold; a NULL cell scores 0."""
    total = None
    for name, op, threshold in rules:
        hit = F.when(_OPS[op](F.col(name), F.lit(Decimal(threshold))), 1).otherwise(0)
        total = hit if total is None else total + hit
    return total.cast("int")
