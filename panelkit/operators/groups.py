"""Group-level operators: scorecards, screens, extremes, spread, medians, ranks.

All group statistics are aggregations with a partial step before the shuffle.
Rank-like results are computed from counts per distinct value rather than by
sorting every row of a group in one task, so a group holding a large share of
rows is never pinned to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from panelkit.functions.exact import exact_mean, rounded, rounded_mean
from panelkit.operators.joins import join_null_safe
from panelkit.operators.reshape import stack_indicators


def scorecard(
    df: DataFrame,
    group: str,
    metrics: Mapping[str, str],
    scale: int = 1,
    distinct_count: tuple[str, str] | None = None,
) -> DataFrame:
    """Per group: optional distinct count ``(alias, column)`` and rounded means (``alias -> column``)."""
    aggs = []
    if distinct_count is not None:
        alias, col = distinct_count
        aggs.append(F.count_distinct(col).alias(alias))
    aggs += [rounded_mean(src, scale).alias(alias) for alias, src in metrics.items()]
    return df.groupBy(group).agg(*aggs)


def screen_groups(
    df: DataFrame,
    group: str,
    metrics: Mapping[str, str],
    rules: Sequence[tuple[str, Callable[[Column], Column]]],
    scale: int = 1,
) -> DataFrame:
    """Scorecard of the groups whose unrounded means pass every rule ``(column, test)``."""
    aggs = [rounded_mean(src, scale).alias(alias) for alias, src in metrics.items()]
    tests = [exact_mean(col).alias(f"__rule{i}") for i, (col, _) in enumerate(rules)]
    out = df.groupBy(group).agg(*aggs, *tests)
    for i, (_, test) in enumerate(rules):
        out = out.where(test(F.col(f"__rule{i}")))
    return out.select(group, *metrics)


def _best_worst(value: Column, label: Column, prefix: str) -> list[Column]:
    # max(struct(v, name)) picks the largest value and, among its rows, the
    # greatest non-NULL name; max(struct(-v, name)) does the same for the
    # smallest value.  Both reduce map-side, unlike a rank over the group.
    return [
        F.max(F.when(value.isNotNull(), F.struct(value.alias("v"), label.alias("n")))).alias(f"{prefix}hi"),
        F.max(F.when(value.isNotNull(), F.struct((-value).alias("v"), label.alias("n")))).alias(f"{prefix}lo"),
    ]


def extremes(df: DataFrame, group: str, value: str, label: str) -> DataFrame:
    """Per group: the largest and smallest value, the greatest label holding each, and the gap."""
    per = df.where(F.col(value).isNotNull()).groupBy(group).agg(*_best_worst(F.col(value), F.col(label), ""))
    return per.select(
        group,
        F.col("hi.n").alias("best_district"),
        F.col("hi.v").alias("best_vacc_pct"),
        F.col("lo.n").alias("worst_district"),
        (-F.col("lo.v")).cast(DecimalType(9, 2)).alias("worst_vacc_pct"),
        rounded(F.col("hi.v") + F.col("lo.v"), 1).alias("gap_within_state"),
    )


def extremes_long(df: DataFrame, group: str, label: str, indicators: Sequence[str], polarity: DataFrame) -> DataFrame:
    """Best and worst label of each group on every indicator, by indicator polarity.

    ``polarity`` has ``indicator`` and ``higher`` (boolean), at most one row per
    indicator, and is broadcast.  One aggregation covers all indicators.
    """
    aggs = []
    for c in indicators:
        aggs += _best_worst(F.col(c), F.col(label), f"{c}__")
    wide = df.groupBy(group).agg(*aggs)
    long = stack_indicators(wide, [group], {"hi": "{}__hi", "lo": "{}__lo"}, indicators).where(F.col("hi").isNotNull())
    long = long.join(F.broadcast(polarity), "indicator")
    higher = F.col("higher")
    value_type = DecimalType(9, 2)
    hi_v, lo_v = F.col("hi.v"), (-F.col("lo.v")).cast(value_type)
    return long.select(
        group,
        "indicator",
        F.when(higher, F.col("hi.n")).otherwise(F.col("lo.n")).alias("best_district"),
        F.when(higher, hi_v).otherwise(lo_v).alias("best_value"),
        F.when(higher, F.col("lo.n")).otherwise(F.col("hi.n")).alias("worst_district"),
        F.when(higher, lo_v).otherwise(hi_v).alias("worst_value"),
        rounded(hi_v - lo_v, 1).alias("gap"),
    )


def scorecard_long(df: DataFrame, keys: Sequence[str], indicators: Sequence[str], scale: int = 1) -> DataFrame:
    """Per key group and indicator: non-NULL count and rounded exact mean."""
    aggs = []
    for c in indicators:
        aggs += [F.count(c).alias(f"n__{c}"), F.sum(c).alias(f"s__{c}")]
    wide = df.groupBy(*keys).agg(*aggs)
    long = stack_indicators(wide, keys, {"reporting": "n__{}", "total": "s__{}"}, indicators)
    return long.select(*keys, "indicator", "reporting", rounded(F.try_divide(F.col("total"), F.col("reporting")), scale).alias("mean_value"))


def dispersion(df: DataFrame, keys: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Per key group and indicator: count, mean, sample standard deviation, coefficient of variation."""
    aggs = []
    for c in indicators:
        x = F.col(c).cast(DoubleType())
        aggs += [
            F.count(c).alias(f"n__{c}"),
            exact_mean(c).cast(DoubleType()).alias(f"m__{c}"),
            F.stddev_samp(x).alias(f"sd__{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    long = stack_indicators(wide, keys, {"n": "n__{}", "mean_value": "m__{}", "sd": "sd__{}"}, indicators)
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    cv = F.when(sd.isNotNull() & F.col("mean_value").isNotNull() & (F.col("mean_value") != 0), sd / F.col("mean_value"))
    return long.select(*keys, "indicator", "n", "mean_value", sd.alias("stddev_value"), cv.alias("cv"))


def exact_median(df: DataFrame, keys: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Exact median per key group and indicator, from running counts over distinct values.

    The number of distinct values of a percentage is bounded by its domain, so
    the counts stay few however many rows a group has.  NULL is a value with
    count 0, which keeps groups without any value.
    """
    part = [*keys, "indicator"]
    long = stack_indicators(df, keys, {"value": "{}"}, indicators)
    counts = long.groupBy(*part, "value").agg(F.count("value").alias("cnt"))
    w = Window.partitionBy(*part).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select(*part, "value", "cnt", F.sum("cnt").over(w).alias("upto"), F.sum("cnt").over(Window.partitionBy(*part)).alias("n"))
    # 1-based positions of the two middle values (equal when n is odd).
    lo_pos, hi_pos = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    holds = lambda pos: F.when((F.col("upto") - F.col("cnt") < pos) & (F.col("upto") >= pos), F.col("value"))
    median = ((F.max(holds(lo_pos)) + F.max(holds(hi_pos))) / F.lit(2)).cast(DecimalType(10, 3))
    return running.groupBy(*part).agg(F.max("n").alias("n"), median.alias("median_value"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], indicators: Sequence[str], fractions=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key group and indicator (mergeable sketches, one pass)."""
    aggs = []
    for c in indicators:
        aggs += [F.count(c).alias(f"n__{c}"), F.percentile_approx(c, list(fractions), accuracy).alias(f"q__{c}")]
    wide = df.groupBy(*keys).agg(*aggs)
    long = stack_indicators(wide, keys, {"n": "n__{}", "q": "q__{}"}, indicators).where(F.col("n") > 0)
    names = [f"q{int(round(p * 100))}" for p in fractions]
    return long.select(*keys, "indicator", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence[str], entity: str, log_size: int = 16) -> DataFrame:
    """Row count and an estimate of distinct non-NULL entities per key group.

    One theta sketch per group, merged over tasks in one pass.  It keeps up to
    ``2 ** log_size`` hashes, so smaller groups are counted exactly and the
    relative standard error of larger ones is below 0.5%.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(entity, log_size))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(estimate, F.lit(0)).cast("long").alias("districts_estimate"))


def rank_in_rounds(df: DataFrame, group: str, period: str, base: str, current: str, value: str) -> DataFrame:
    """Rank groups by mean value, descending, in each round (ties share a rank), and the move.

    Means are ranked within bands, one for each whole number, and the groups in
    higher bands are added, so no task sorts all groups however many there are.
    """
    scoped = df.where(F.col(group).isNotNull() & F.col(period).isin(base, current))
    means = scoped.groupBy(group, period).agg(exact_mean(value).alias("__mean")).where(F.col("__mean").isNotNull())
    means = means.withColumn("__band", F.floor("__mean"))
    higher = Window.partitionBy("__p").orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    bands = means.groupBy(F.col(period).alias("__p"), F.col("__band").alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    bands = bands.select("__p", "__b", F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__above"))
    inside = F.rank().over(Window.partitionBy(period, "__band").orderBy(F.desc("__mean")))
    joined = means.join(bands, (F.col(period) == F.col("__p")) & (F.col("__band") == F.col("__b")))
    ranked = joined.withColumn("__rank", (F.col("__above") + inside).cast("int"))
    moved = ranked.groupBy(group).agg(
        F.max(F.when(F.col(period) == base, F.col("__rank"))).alias("base_rank"),
        F.max(F.when(F.col(period) == current, F.col("__rank"))).alias("current_rank"),
    )
    return moved.withColumn("rank_change", F.col("base_rank") - F.col("current_rank"))


def percent_rank_in_group(df: DataFrame, group: str, value: str, carry: Sequence[str]) -> DataFrame:
    """``(r - 1) / (n - 1)`` per row, r = 1 + rows of the group with a smaller value.

    Computed from counts per distinct ``(group, value)`` and joined back on
    that pair, so no task sorts a whole group; the pair key spreads a large
    group over many join partitions.
    """
    rows = df.where(F.col(value).isNotNull())
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = counts.select(
        F.col(group).alias("__g"),
        F.col(value).alias("__v"),
        (F.sum("cnt").over(w) - F.col("cnt")).alias("smaller"),
        F.sum("cnt").over(Window.partitionBy(group)).alias("n"),
    )
    on = F.col(group).eqNullSafe(F.col("__g")) & (F.col(value) == F.col("__v"))
    joined = rows.select(group, *carry, value).join(ranks, on)
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("smaller").cast(DoubleType()) / (F.col("n") - 1).cast(DoubleType()))
    return joined.select(group, *carry, value, pct.alias("pct_rank"))


def range_by_round(df: DataFrame, group: str, period: str, base: str, current: str, value: str) -> DataFrame:
    """Per group: the spread (max - min) of the value in each round and its change."""
    scoped = df.where(F.col(value).isNotNull())

    def spread(p: str) -> Column:
        v = F.when(F.col(period) == p, F.col(value))
        return F.max(v) - F.min(v)

    per = scoped.groupBy(group).agg(
        spread(base).alias("g_base"),
        spread(current).alias("g_cur"),
        F.count_if(F.col(period).isin(base, current)).alias("n"),
    ).where(F.col("n") > 0)
    return per.select(
        group,
        rounded("g_base", 1).alias("base_gap"),
        rounded("g_cur", 1).alias("current_gap"),
        rounded(F.col("g_cur") - F.col("g_base"), 1).alias("gap_change"),
    )
