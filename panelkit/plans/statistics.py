"""Statistical reports: correlations between indicators and a least-squares fit of stunting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelkit.functions.exact import exact_mean, weighted_sum
from panelkit.operators import stats
from panelkit.plans.health import AMENITY_WEIGHTS, BASE, CURRENT, panel
from panelkit.plans.states import amenity_score_sql
from panelkit.schema import INDICATORS, STATE, YEAR


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of indicators across rows, in each round (231 pairs)."""
    rows = panel(spark, data_dir).where(F.col(YEAR).isin(BASE, CURRENT))
    return stats.correlation_pairs(rows, [YEAR], INDICATORS)


def _pearson_sql(a: str, b: str) -> tuple[str, str]:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    n = f"COUNT(*) FILTER (WHERE {both})"
    vx = f"VAR_POP({x}) FILTER (WHERE {both})"
    vy = f"VAR_POP({y}) FILTER (WHERE {both})"
    cov = f"COVAR_POP({x}, {y}) FILTER (WHERE {both})"
    corr = f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN GREATEST(-1.0, LEAST(1.0, {cov} / SQRT({vx} * {vy}))) END"
    return n, corr


def _correlation_sql() -> str:
    parts = []
    for i, a in enumerate(INDICATORS):
        for b in INDICATORS[i + 1 :]:
            n, corr = _pearson_sql(a, b)
            parts.append(
                f"SELECT year, '{a}' AS indicator_a, '{b}' AS indicator_b, {n} AS n, {corr} AS correlation "
                f"FROM district_panel WHERE year IN ('{BASE}', '{CURRENT}') GROUP BY year"
            )
    return "\nUNION ALL\n".join(parts)


INDICATOR_CORRELATION_SQL = _correlation_sql()

LIFESTYLE = ("tobaco_men_15", "alcohol_men_15")
BLOOD_PRESSURE = ("men_bp_mild", "men_bp_sev", "men_bp_ele_med")


def lifestyle_bp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across states, correlation of men's tobacco and alcohol use with raised blood pressure (current round)."""
    rows = panel(spark, data_dir).where((F.col(YEAR) == F.lit(CURRENT)) & F.col(STATE).isNotNull())
    means = rows.groupBy(STATE).agg(*[exact_mean(c).cast(DoubleType()).alias(c) for c in LIFESTYLE + BLOOD_PRESSURE])
    pairs = [(a, b) for a in LIFESTYLE for b in BLOOD_PRESSURE]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += stats.pearson_aggs(a, b, f"p{i}_")
    wide = means.agg(*aggs)
    entries = [
        F.struct(
            F.lit(a).alias("lifestyle"),
            F.lit(b).alias("bp_indicator"),
            F.col(f"p{i}_n").alias("states"),
            stats.pearson_from(f"p{i}_").alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*entries)))


def _lifestyle_sql() -> str:
    means = ", ".join(f"AVG({c}) AS {c}" for c in LIFESTYLE + BLOOD_PRESSURE)
    parts = []
    for a in LIFESTYLE:
        for b in BLOOD_PRESSURE:
            n, corr = _pearson_sql(a, b)
            parts.append(f"SELECT '{a}' AS lifestyle, '{b}' AS bp_indicator, {n} AS states, {corr} AS correlation FROM m")
    return (
        f"WITH m AS (SELECT state_name, {means} FROM district_panel WHERE year = '{CURRENT}' AND state_name IS NOT NULL "
        f"GROUP BY state_name)\n" + "\nUNION ALL\n".join(parts)
    )


LIFESTYLE_BP_CORRELATION_SQL = _lifestyle_sql()


def infra_outcome_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit per round: stunting = intercept + a * amenity score + b * institutional births."""
    rows = panel(spark, data_dir).where(
        F.col(YEAR).isin(BASE, CURRENT) & F.col("child_5_stunted").isNotNull() & F.col("dc_insti_births").isNotNull()
    )
    return stats.least_squares_2(
        rows,
        [YEAR],
        F.col("child_5_stunted"),
        weighted_sum(AMENITY_WEIGHTS),
        F.col("dc_insti_births"),
        ("coef_infrastructure", "coef_births"),
    )


def _regression_sql() -> str:
    x1, x2, y = "s", "CAST(dc_insti_births AS DOUBLE)", "CAST(child_5_stunted AS DOUBLE)"
    det = "(VAR_POP(s) * VAR_POP(x2) - COVAR_POP(s, x2) * COVAR_POP(s, x2))"
    ok = f"(COUNT(*) >= 3 AND VAR_POP(s) > 0 AND VAR_POP(x2) > 0 AND {det} > 1e-12 * VAR_POP(s) * VAR_POP(x2))"
    b1 = f"(COVAR_POP(s, y) * VAR_POP(x2) - COVAR_POP(x2, y) * COVAR_POP(s, x2)) / {det}"
    b2 = f"(COVAR_POP(x2, y) * VAR_POP(s) - COVAR_POP(s, y) * COVAR_POP(s, x2)) / {det}"
    return f"""
WITH r AS (SELECT year, CAST({amenity_score_sql()} AS DOUBLE) AS {x1}, {x2} AS x2, {y} AS y FROM district_panel
           WHERE year IN ('{BASE}', '{CURRENT}') AND child_5_stunted IS NOT NULL AND dc_insti_births IS NOT NULL),
f AS (SELECT year, COUNT(*) AS n, AVG(y) AS my, AVG(s) AS m1, AVG(x2) AS m2,
             CASE WHEN {ok} THEN {b1} END AS b1, CASE WHEN {ok} THEN {b2} END AS b2,
             COVAR_POP(s, y) AS c1y, COVAR_POP(x2, y) AS c2y, VAR_POP(y) AS vyy
      FROM r GROUP BY year)
SELECT year, n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_infrastructure, b2 AS coef_births,
       CASE WHEN vyy > 0 THEN (b1 * c1y + b2 * c2y) / vyy END AS r_squared
FROM f
"""


INFRA_OUTCOME_REGRESSION_SQL = _regression_sql()
