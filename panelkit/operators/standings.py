"""Ranks and running totals over tables of any size.

A window over a whole group would sort the group in one task.  Here rows are
counted per distinct amount, amounts are cut into bands of about equal size,
and each band is sorted by itself; totals of the bands before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands per group, found in two steps of STEP comparisons each.
STEP = 16
BANDS = STEP * STEP


def standings(df: DataFrame, by: Sequence[str], amount: str) -> DataFrame:
    """One row per distinct ``amount`` of each ``by`` group, with what lies above it.

    Columns: ``by``, ``amount``, ``rows`` with that amount, ``ahead`` (rows
    with a larger one) and ``ahead_total`` (their summed amounts).  Whole
    amounts add up exactly.  NULL amounts must be filtered out before; groups
    are compared as NULL-safe, so a NULL group is one of its own.
    """
    whole = dict(df.dtypes)[amount] in ("int", "bigint")
    as_sum = (lambda c: c.cast("decimal(38,0)")) if whole else (lambda c: c.cast("double"))
    counted = df.groupBy(*by, amount).agg(F.count(F.lit(1)).alias("rows"))
    edges = [i / BANDS for i in range(1, BANDS)]
    # One row of cuts per group, from the distinct amounts: equal ones never fill a band.
    cuts = counted.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.percentile_approx(amount, edges, 10_000).alias("_cuts"))
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda cut, i: i % STEP == STEP - 1))
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    below = lambda edges: F.size(F.filter(edges, lambda cut: cut < F.col(amount)))
    near = counted.join(cuts, same).withColumn("_from", below(F.col("_coarse")) * STEP)
    band = (F.col("_from") + below(F.slice("_cuts", F.col("_from") + 1, STEP - 1))).alias("_band")
    banded = near.select(*by, amount, "rows", band, as_sum(F.col(amount) * F.col("rows")).alias("_sum"))
    above = Window.partitionBy(*by).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy(*by, "_band").agg(F.sum("rows").alias("_n"), F.sum("_sum").alias("_t"))
    before = bands.select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_band").alias("_of"), F.sum("_n").over(above).alias("_n"), F.sum("_t").over(above).alias("_t")
    )
    within = Window.partitionBy(*by, "_band").orderBy(F.desc(amount)).rowsBetween(Window.unboundedPreceding, -1)
    placed = banded.withColumn("_n_in", F.sum("rows").over(within)).withColumn("_t_in", F.sum("_sum").over(within))
    plus = lambda a, b: F.coalesce(F.col(a), as_sum(F.lit(0)) if a[1] == "t" else F.lit(0)) + F.coalesce(F.col(b), as_sum(F.lit(0)) if b[1] == "t" else F.lit(0))
    return placed.join(before, same & (F.col("_band") == F.col("_of"))).select(
        *by, amount, "rows", plus("_n", "_n_in").alias("ahead"), plus("_t", "_t_in").alias("ahead_total")
    )


def row_standings(df: DataFrame, by: str, amount: Column) -> DataFrame:
    """Add each row's place in its ``by`` group: ``ahead`` (rows with a larger amount), ``reached`` and ``total``.

    ``reached`` sums the amounts that are as large or larger, ``total`` all of
    them, exactly.  ``amount`` is a whole number, never NULL; ``by`` is never
    NULL and has few values.  Each row is moved once.  An amount that very many
    rows share has a band of its own, in which nothing needs sorting, so these
    rows are spread over tasks.
    """
    step, key = STEP // 2, F.col("_amount")  # fewer bands, as every row looks for its own
    edges = [i / step**2 for i in range(1, step**2)]
    cuts = df.groupBy(by).agg(F.array_distinct(F.percentile_approx(amount, edges, 10_000)).alias("_cuts"))
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda cut, i: i % step == step - 1))
    below = lambda cuts: F.size(F.filter(cuts, lambda cut: cut < key))
    near = df.withColumn("_amount", amount).join(F.broadcast(cuts), by).withColumn("_from", below(F.col("_coarse")) * step)
    near = near.withColumn("_below", F.col("_from") + below(F.slice("_cuts", F.col("_from") + 1, step - 1)))
    alone = F.coalesce(F.get("_cuts", F.col("_below")) == key, F.lit(False)).cast("int")
    banded = near.select(*df.columns, (F.col("_below") * 2 + alone).alias("_band"))
    whole = amount.cast("decimal(38,0)")
    bands = banded.groupBy(by, "_band").agg(F.count(F.lit(1)).alias("_n"), F.sum(whole).alias("_t"))
    above = Window.partitionBy(by).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select(
        by,
        "_band",
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_before"),
        "_t",
        F.sum("_t").over(Window.partitionBy(by)).alias("total"),
    )
    alike = F.col("_band") % 2 == 1
    part = F.when(alike, F.pmod(F.xxhash64(*df.columns), F.lit(BANDS))).otherwise(0)
    spread = banded.repartition(by, "_band", part).withColumn("_part", part)
    within = Window.partitionBy(by, "_band", "_part").orderBy(amount.desc())
    placed = spread.withColumn("_rank", F.rank().over(within)).withColumn("_sum", F.sum(whole).over(within))
    reached = F.col("_before") + F.when(alike, F.col("_t")).otherwise(F.col("_sum"))
    return placed.join(F.broadcast(before), [by, "_band"]).select(*df.columns, (F.col("_n") + F.col("_rank") - 1).alias("ahead"), reached.alias("reached"), "total")


def nth_smallest(df: DataFrame, amount: str, n: int):
    """The ``n``-th smallest amount, counted from 1 with repeats."""
    ahead = df.count() - n
    found = standings(df.select(amount), [], amount).where((F.col("ahead") <= ahead) & (F.col("ahead") + F.col("rows") > ahead))
    return found.first()[amount]
