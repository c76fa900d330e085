"""Segments of rows by conditions on their columns, so that a target differs most between segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.reshape import stack_indicators


@dataclass
class Segment:
    """Rows whose columns lie in ``bounds`` (above, up to), their number and summed target."""

    rows: int
    total: float
    bounds: Mapping[str, tuple[float | None, float | None]] = field(default_factory=dict)

    def holds(self) -> Column:
        """True for the segment's rows."""
        test = F.lit(True)
        for c, (above, up_to) in self.bounds.items():
            test = test & (F.lit(True) if above is None else F.col(c) > above) & (F.lit(True) if up_to is None else F.col(c) <= up_to)
        return test

    def cut(self, column: str, value: float, rows: int, total: float) -> tuple[Segment, Segment]:
        """The part up to ``value``, of which rows and total are given, and the part above it."""
        above, up_to = self.bounds.get(column, (None, None))
        low = Segment(rows, total, {**self.bounds, column: (above, value)})
        return low, Segment(self.rows - rows, self.total - total, {**self.bounds, column: (value, up_to)})


def best_cuts(df: DataFrame, segments: Sequence[Segment], columns: Sequence[str], target: str, least: int) -> dict[int, tuple]:
    """Per segment, by position: ``(gain, column, value, rows, total)`` of the cut that lowers the squared deviations most.

    One pass over the rows.  Rows are summed per segment, column and value, so
    the windows hold distinct values, not rows.  Both parts keep ``least``
    rows; segments that no such cut improves are left out.
    """
    at = F.coalesce(*[F.when(s.holds(), F.lit(i)) for i, s in enumerate(segments)])
    long = stack_indicators(df.withColumn("_at", at).where("_at IS NOT NULL"), ["_at", target], {"value": "{}"}, columns, "column")
    sums = long.groupBy("_at", "column", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("t"))
    whole = Window.partitionBy("_at", "column")
    upward = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = sums.select("_at", "column", "value", F.sum("n").over(upward).alias("n"), F.sum("t").over(upward).alias("t"), F.sum("n").over(whole).alias("all_n"), F.sum("t").over(whole).alias("all_t"))
    n, t, rest = F.col("n"), F.col("t").cast("double"), F.col("all_n") - F.col("n")
    apart = t / n - (F.col("all_t") - t) / rest
    gain = apart * apart * n * rest / F.col("all_n")
    cuts = parts.where((n >= least) & (rest >= least)).withColumn("gain", gain).where("gain > 0")
    best = cuts.groupBy("_at").agg(F.max(F.struct("gain", "column", "value", "n", "t")).alias("best"))
    return {r["_at"]: tuple(r["best"]) for r in best.collect()}


def segmented(df: DataFrame, columns: Sequence[str], target: str, most: int, share: float) -> list[Segment]:
    """Cut the rows into at most ``most`` segments, always where it lowers the target's squared deviations most.

    Columns and target hold no NULLs.  Each segment keeps at least ``share``
    of all rows.  Segments come with the highest mean first; no rows give none.
    """
    rows, total = df.agg(F.count(F.lit(1)), F.sum(target)).first()
    if not rows:
        return []
    least = max(1, -int(-rows * share // 1))
    done, fresh, cuts = [], [Segment(rows, total)], {}
    while True:
        found = best_cuts(df, fresh, columns, target, least)
        cuts |= {len(done) + i: cut for i, cut in found.items()}
        done += fresh
        if len(done) - sum(s is None for s in done) >= most or not cuts:
            return sorted((s for s in done if s), key=lambda s: -s.total / s.rows)
        at = max(cuts, key=lambda i: (cuts[i][0], -i))
        _, *cut = cuts.pop(at)
        fresh, done[at] = list(done[at].cut(*cut)), None
