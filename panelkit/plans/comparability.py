"""How far changes between the rounds can be compared: direction of indicators, districts measured once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.exact import rounded
from panelkit.operators.intervals import change_intervals
from panelkit.operators.reshape import stack_indicators
from panelkit.operators.revisions import normalized_indicator
from panelkit.plans.health import BASE, CURRENT, panel, polarity
from panelkit.plans.profiles import panel_quality_gate
from panelkit.plans.sqltext import cents, long_panel, mean_diff_rounded, mean_rounded, round_ratio
from panelkit.schema import CODE, DIMENSIONS, INDICATORS, STATE, YEAR
from panelkit.sources.tables import read_table


def mean_of(total: str, count: str) -> Column:
    """Mean to 20 places, from a sum and a count; NULL for no values."""
    return F.try_divide(F.col(total).cast("decimal(22,4)"), F.col(count).cast("decimal(15,0)")).cast("decimal(30,20)")


def rounded_change(c: Column) -> Column:
    """Round a difference of means to 2 places.

    The means' last digits are cut off, so the difference is first rounded to
    16 places; a half stays a half.
    """
    return rounded(F.round(c, 16), 2)


def _round_sums(value: Column) -> list[Column]:
    base, current = (F.when(F.col(YEAR) == F.lit(r), value.cast("decimal(12,4)")) for r in (BASE, CURRENT))
    return [F.sum(base), F.count(base), F.sum(current), F.count(current)]


SUMS = ("base_sum", "base_n", "current_sum", "current_n")


def polarity_report(panel_df: DataFrame, measured: DataFrame, catalog: DataFrame) -> DataFrame:
    """Signed change of every indicator that a panel column, a long table or the catalog names.

    Names compare trimmed and lower-cased.  No list of indicators is kept: a
    further column, name or catalog row appears by itself.
    """
    columns = [c for c in panel_df.columns if c not in DIMENSIONS]
    aggs = [a.alias(f"{s}{i}") for i, c in enumerate(columns) for s, a in zip(SUMS, _round_sums(F.col(f"`{c}`")))]
    entries = [F.struct(F.lit(c).alias("indicator"), *[F.col(f"{s}{i}").alias(s) for s in SUMS]) for i, c in enumerate(columns)]
    wide = panel_df.agg(*aggs).select(F.inline(F.array(*entries)))
    long = measured.groupBy("indicator").agg(*[a.alias(s) for s, a in zip(SUMS, _round_sums(F.col("value")))])
    sums = wide.unionByName(long).groupBy(normalized_indicator().alias("indicator")).agg(*[F.sum(s).alias(s) for s in SUMS])
    listed = catalog.groupBy(normalized_indicator("column_name").alias("indicator")).agg(F.max("polarity").alias("polarity"), F.lit(True).alias("listed"))
    base, current = mean_of("base_sum", "base_n"), mean_of("current_sum", "current_n")
    gain = F.when(F.col("polarity") == "higher", current - base).when(F.col("polarity") == "lower", base - current)
    return sums.join(listed, "indicator", "full").select(
        "indicator",
        F.coalesce("listed", F.lit(False)).alias("in_catalog"),
        "polarity",
        rounded(base, 2).alias("base_mean"),
        rounded(current, 2).alias("current_mean"),
        rounded_change(gain).alias("improvement_points"),
    )


def indicator_catalog_polarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed change of every measured or listed indicator, by the catalog's polarity.

    The panel is read with its own columns, not the declared ones, so that new ones count.
    """
    return polarity_report(*(read_table(spark, data_dir, t) for t in ("district_panel", "new_indicators", "indicator_catalog")))


_BASE_VALUE, _CURRENT_VALUE = (f"CASE WHEN year = '{r}' THEN value END" for r in (BASE, CURRENT))

INDICATOR_CATALOG_POLARITY_REPORT_SQL = f"""
WITH w AS (SELECT * EXCLUDE (state_name, district_name, district_code) FROM district_panel),
p AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (year))))),
v AS (SELECT year, indicator, value FROM p UNION ALL SELECT year, indicator, value FROM new_indicators),
m AS (SELECT lower(trim(indicator)) AS indicator, {mean_rounded(_BASE_VALUE, 2)} AS base_mean, {mean_rounded(_CURRENT_VALUE, 2)} AS current_mean,
             {mean_diff_rounded(_CURRENT_VALUE, _BASE_VALUE, 2)} AS rise
      FROM v GROUP BY lower(trim(indicator))),
c AS (SELECT lower(trim(column_name)) AS indicator, polarity FROM indicator_catalog)
SELECT indicator, c.indicator IS NOT NULL AS in_catalog, polarity, base_mean, current_mean,
       CASE polarity WHEN 'higher' THEN rise WHEN 'lower' THEN -rise END AS improvement_points
FROM m FULL JOIN c USING (indicator)
"""


def balance_effect(panel_df: DataFrame, directions: DataFrame) -> DataFrame:
    """Each state's change over all values, over districts measured in both rounds, and the difference.

    Values are summed per state and district first, so a state with most rows
    is spread over all tasks; the second sum takes one row per district.  Rows
    move before they are summed, as the sums take several times their room;
    those without a district code, which are never paired, are spread by a hash.
    """
    aggs = [a.alias(f"{s}__{c}") for c in INDICATORS for s, a in zip(SUMS, _round_sums(F.col(c)))]
    measured = panel_df.where(F.col(YEAR).isin(BASE, CURRENT)).select(YEAR, STATE, CODE, *INDICATORS)
    spread = measured.withColumn("__spread", F.when(F.col(CODE).isNull(), F.xxhash64(*INDICATORS)))
    districts = spread.repartition(STATE, CODE, "__spread").groupBy(STATE, CODE, "__spread").agg(*aggs)
    long = stack_indicators(districts, [STATE, CODE], {s: f"{s}__{{}}" for s in SUMS}, INDICATORS)
    both = F.col(CODE).isNotNull() & (F.col("base_n") > 0) & (F.col("current_n") > 0)
    sums = long.groupBy(STATE, "indicator").agg(
        *[F.sum(s).alias(s) for s in SUMS], *[F.sum(F.when(both, F.col(s))).alias(f"paired_{s}") for s in SUMS]
    )

    def change(prefix: str) -> Column:
        rise = mean_of(f"{prefix}current_sum", f"{prefix}current_n") - mean_of(f"{prefix}base_sum", f"{prefix}base_n")
        return F.when(F.col("higher"), rise).when(~F.col("higher"), -rise)

    paired = F.coalesce(F.col("paired_base_n") + F.col("paired_current_n"), F.lit(0))
    return sums.join(F.broadcast(directions), "indicator", "left").select(
        STATE,
        "indicator",
        rounded_change(change("")).alias("all_change"),
        rounded_change(change("paired_")).alias("paired_change"),
        rounded_change(change("") - change("paired_")).alias("balance_effect"),
        (F.col("base_n") + F.col("current_n") - paired).alias("unpaired_values"),
    )


def state_balance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each state's change comes from districts measured in only one round."""
    return balance_effect(panel(spark, data_dir), polarity(spark, data_dir))


def _balance_sql() -> str:
    def part(r: str, paired: bool) -> str:
        return f"CASE WHEN year = '{r}'{' AND paired' if paired else ''} THEN value END"

    all_base, all_current, base, current = (part(r, p) for p in (False, True) for r in (BASE, CURRENT))

    def s(x: str) -> str:
        return f"SUM({cents(x)})"

    def n(x: str) -> str:
        return f"CAST(COUNT({x}) AS HUGEINT)"

    effect = (
        f"(({s(all_current)} * {n(all_base)} - {s(all_base)} * {n(all_current)}) * {n(base)} * {n(current)}"
        f" - ({s(current)} * {n(base)} - {s(base)} * {n(current)}) * {n(all_base)} * {n(all_current)})"
    )
    divisor = f"100 * {n(all_base)} * {n(all_current)} * {n(base)} * {n(current)}"
    return f"""
WITH l AS (SELECT * FROM {long_panel()} WHERE year IN ('{BASE}', '{CURRENT}')),
v AS (SELECT *, district_code IS NOT NULL
             AND COUNT({part(BASE, False)}) OVER w > 0 AND COUNT({part(CURRENT, False)}) OVER w > 0 AS paired
      FROM l WINDOW w AS (PARTITION BY state_name, district_code, indicator)),
g AS (SELECT state_name, indicator, {mean_diff_rounded(all_current, all_base, 2)} AS a, {mean_diff_rounded(current, base, 2)} AS p,
             {round_ratio(effect, divisor, 2)} AS e, COUNT(value) FILTER (WHERE NOT paired) AS unpaired_values
      FROM v GROUP BY state_name, indicator)
SELECT state_name, indicator, a * d AS all_change, p * d AS paired_change, e * d AS balance_effect, unpaired_values
FROM g JOIN (SELECT column_name, CASE polarity WHEN 'higher' THEN 1 ELSE -1 END AS d FROM indicator_catalog) ON column_name = indicator
"""


STATE_BALANCE_EFFECT_SQL = _balance_sql()


def state_change_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's change of every indicator, positive if better, with the interval that chance alone could give."""
    found = change_intervals(panel_quality_gate(spark, data_dir), STATE, CODE, YEAR, BASE, CURRENT, INDICATORS)
    signed = found.join(F.broadcast(polarity(spark, data_dir)), "indicator", "left")
    better = lambda up, down: F.when(F.col("higher"), F.col(up)).otherwise(-F.col(down))
    return signed.select(
        STATE,
        "indicator",
        F.col("base_count").alias("base_districts"),
        F.col("current_count").alias("current_districts"),
        better("change", "change").alias("change"),
        better("low", "high").alias("low"),
        better("high", "low").alias("high"),
    )
