"""Confidence intervals of changes between two periods, from sums alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.likeness import known

#: The 97.5% quantile of the normal distribution.
Z = 1.959963984540054
#: Values are taken from here, the middle of their range, which keeps the sums of their powers small.
MIDDLE = 50.0


def change_intervals(rows: DataFrame, group: str, entity: str, period: str, base: str, current: str, columns: Sequence[str]) -> DataFrame:
    """Per group and column: values in both periods, change of the mean, and its 95% interval.

    ``low`` and ``high`` are what redrawing the group's entities with
    replacement gives, each with all its rows.  The change is nearly a sum of
    one term per entity: how far its values pull the two means.  The terms'
    variance and skewness give the quantiles by a Cornish-Fisher expansion, so
    nothing is drawn: one pass adds up powers and products of values, and a
    group with most of the rows is combined in the map tasks.

    ``rows`` have at most one row per entity and period; only values from 0 to
    100 count.  The change is current minus base, NULL with its interval if
    either has no value.
    """
    value = lambda c, p: F.max(F.when((F.col(period) == p) & known(c), F.col(c).cast("double") - MIDDLE))
    pairs = rows.groupBy(group, entity).agg(*[F.struct(value(c, base).alias("b"), value(c, current).alias("c")).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("indicator"), F.col(f"{c}.b").alias("b"), F.col(f"{c}.c").alias("c")) for c in columns]
    long = pairs.select(group, F.inline(F.array(*entries)))
    b, c = F.col("b"), F.col("c")
    both = lambda x: F.when(b.isNotNull() & c.isNotNull(), x)
    total = lambda x, name: F.coalesce(F.sum(x), F.lit(0.0)).alias(name)
    sums = long.groupBy(group, "indicator").agg(
        F.count(b).alias("base_n"), total(b, "b1"), total(b * b, "b2"), total(b * b * b, "b3"),
        F.count(c).alias("current_n"), total(c, "c1"), total(c * c, "c2"), total(c * c * c, "c3"),
        F.count(both(b)).alias("n"), total(both(b), "pb"), total(both(c), "pc"), total(both(b * b), "pbb"), total(both(c * c), "pcc"),
        total(b * c, "pbc"), total(b * b * c, "pbbc"), total(b * c * c, "pbcc"),
    )
    col = lambda name: F.col(name)
    mb, mc = F.try_divide(col("b1"), col("base_n")), F.try_divide(col("c1"), col("current_n"))
    # Central sums; those of products are over entities with both values.
    squares = lambda x, m, n: col(f"{x}2") - n * m * m
    cubes = lambda x, m, n: col(f"{x}3") - 3 * m * col(f"{x}2") + 2 * n * m * m * m
    n = col("n")
    bc = col("pbc") - mb * col("pc") - mc * col("pb") + n * mb * mc
    bbc = col("pbbc") - mc * col("pbb") - 2 * mb * col("pbc") + 2 * mb * mc * col("pb") + mb * mb * col("pc") - n * mb * mb * mc
    bcc = col("pbcc") - mb * col("pcc") - 2 * mc * col("pbc") + 2 * mb * mc * col("pc") + mc * mc * col("pb") - n * mb * mc * mc
    u, v = 1 / col("current_n"), 1 / col("base_n")  # each value's weight in its mean
    variance = u * u * squares("c", mc, col("current_n")) + v * v * squares("b", mb, col("base_n")) - 2 * u * v * bc
    third = u * u * u * cubes("c", mc, col("current_n")) - v * v * v * cubes("b", mb, col("base_n")) - 3 * u * u * v * bcc + 3 * u * v * v * bbc
    spread = F.sqrt(F.greatest(variance, F.lit(0.0)))
    shift: Column = F.when(variance > 1e-12, (Z * Z - 1) / 6 * third / variance).otherwise(0.0)
    change = mc - mb
    found = change.isNotNull()
    return sums.select(
        group,
        "indicator",
        col("base_n").alias("base_count"),
        col("current_n").alias("current_count"),
        change.alias("change"),
        F.when(found, change - Z * spread + shift).alias("low"),
        F.when(found, change + Z * spread + shift).alias("high"),
    )
