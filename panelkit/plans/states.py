"""State-level reports: scorecards, change between rounds, screens, extremes, spread."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import change, groups, scoring
from panelkit.plans.health import (
    AMENITY_WEIGHTS,
    ANOMALY_BIRTHS_ABOVE,
    ANOMALY_STUNTING_ABOVE,
    BASE,
    CURRENT,
    TIER_EDGES,
    TIER_LABELS,
    panel,
    polarity,
)
from panelkit.plans.sqltext import cents, long_panel, mean_diff_rounded, mean_rounded, round_decimal, round_ratio
from panelkit.schema import CODE, DISTRICT, INDICATORS, STATE, YEAR


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir).where(F.col(YEAR) == F.lit(CURRENT))


def _two_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir).where(F.col(YEAR).isin(BASE, CURRENT))


def _ordered(df: DataFrame, first, *rest: str) -> DataFrame:
    return df.orderBy(first, *rest)


SNAPSHOT_METRICS = {
    "avg_institutional_births": "dc_insti_births",
    "avg_anc4_visits": "mc_anc_4",
    "avg_full_vaccination": "cv_12_23_full_vacc",
    "avg_child_stunting": "child_5_stunted",
    "avg_skilled_birth_attendance": "births_skill_personnel",
}


def snapshot_of(df: DataFrame) -> DataFrame:
    """Current-round scorecard of a panel: distinct district names and five core means."""
    card = groups.scorecard(df.where(F.col(YEAR) == F.lit(CURRENT)), STATE, SNAPSHOT_METRICS, 1, ("total_districts", DISTRICT))
    return _ordered(card, F.col("avg_institutional_births").desc_nulls_last(), STATE)


def group_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-round state scorecard: district count and five core indicator means."""
    return snapshot_of(panel(spark, data_dir))


def _snapshot_sql(table: str) -> str:
    means = ", ".join(f"{mean_rounded(src)} AS {alias}" for alias, src in SNAPSHOT_METRICS.items())
    return f"""
SELECT state_name, COUNT(DISTINCT district_name) AS total_districts, {means}
FROM {table} WHERE year = '{CURRENT}' GROUP BY state_name
"""


GROUP_SNAPSHOT_SQL = _snapshot_sql("district_panel")


def group_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each state's mean institutional birth rate (current minus base)."""
    out = change.group_change(
        panel(spark, data_dir), STATE, YEAR, BASE, CURRENT, "dc_insti_births", True,
        ("institutional_birth_2014", "institutional_birth_2019", "improvement_points"),
    )
    return _ordered(out, F.col("improvement_points").desc_nulls_last(), STATE)


def _change_sql(col: str, aliases: tuple[str, str, str], higher: bool) -> str:
    b = f"CASE WHEN year = '{BASE}' THEN {col} END"
    c = f"CASE WHEN year = '{CURRENT}' THEN {col} END"
    diff = mean_diff_rounded(c, b) if higher else mean_diff_rounded(b, c)
    return f"""
SELECT state_name, {mean_rounded(b)} AS {aliases[0]}, {mean_rounded(c)} AS {aliases[1]}, {diff} AS {aliases[2]}
FROM district_panel GROUP BY state_name
"""


GROUP_PROGRESS_SQL = _change_sql(
    "dc_insti_births", ("institutional_birth_2014", "institutional_birth_2019", "improvement_points"), True
)


def group_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall in each state's mean anaemia rate among women (base minus current)."""
    out = change.group_change(
        panel(spark, data_dir), STATE, YEAR, BASE, CURRENT, "wom_15_49_anaemic", False,
        ("anaemia_rate_2014", "anaemia_rate_2019", "improvement_points"),
    )
    return _ordered(out, F.col("improvement_points").desc_nulls_last(), STATE)


GROUP_REDUCTION_SQL = _change_sql("wom_15_49_anaemic", ("anaemia_rate_2014", "anaemia_rate_2019", "improvement_points"), False)

ANOMALY_METRICS = {
    "avg_institutional_births": "dc_insti_births",
    "avg_child_stunting": "child_5_stunted",
    "avg_child_underweight": "child_5_underweight",
    "avg_exclusive_breastfeeding_6m": "cfp_bf_6mon",
    "avg_adequate_diet_6_23m": "bf_6_23_ad_deit",
}


def group_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-round states with mean institutional births above 80 yet mean stunting above 35."""
    rules = [
        ("dc_insti_births", lambda m: m > F.lit(ANOMALY_BIRTHS_ABOVE)),
        ("child_5_stunted", lambda m: m > F.lit(ANOMALY_STUNTING_ABOVE)),
    ]
    out = groups.screen_groups(_current(spark, data_dir), STATE, ANOMALY_METRICS, rules)
    return _ordered(out, F.col("avg_child_stunting").desc_nulls_last(), STATE)


GROUP_ANOMALIES_SQL = f"""
SELECT state_name, {", ".join(f"{mean_rounded(src)} AS {alias}" for alias, src in ANOMALY_METRICS.items())}
FROM district_panel WHERE year = '{CURRENT}' GROUP BY state_name
HAVING COUNT(dc_insti_births) > 0 AND SUM(dc_insti_births) > {ANOMALY_BIRTHS_ABOVE} * COUNT(dc_insti_births)
   AND COUNT(child_5_stunted) > 0 AND SUM(child_5_stunted) > {ANOMALY_STUNTING_ABOVE} * COUNT(child_5_stunted)
"""

VACCINATION_METRICS = {
    "full_vaccination_pct": "cv_12_23_full_vacc",
    "bcg_pct": "cv_12_23_bcg",
    "polio_pct": "cv_12_23_polio",
    "dpt_pct": "cv_12_23_dpt",
}

LIFESTYLE_METRICS = {
    "tobacco_use_pct": "tobaco_men_15",
    "alcohol_use_pct": "alcohol_men_15",
    "bp_mild_pct": "men_bp_mild",
    "bp_severe_pct": "men_bp_sev",
    "bp_on_medication_pct": "men_bp_ele_med",
}


def vaccination_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-round state means of full, BCG, polio and DPT vaccination."""
    out = groups.scorecard(_current(spark, data_dir), STATE, VACCINATION_METRICS)
    return _ordered(out, F.col("full_vaccination_pct").desc_nulls_last(), STATE)


def lifestyle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-round state means of men's tobacco, alcohol and blood pressure indicators."""
    out = groups.scorecard(_current(spark, data_dir), STATE, LIFESTYLE_METRICS)
    return _ordered(out, F.col("tobacco_use_pct").desc_nulls_last(), STATE)


def _card_sql(metrics: dict) -> str:
    means = ", ".join(f"{mean_rounded(src)} AS {alias}" for alias, src in metrics.items())
    return f"SELECT state_name, {means} FROM district_panel WHERE year = '{CURRENT}' GROUP BY state_name"


VACCINATION_SCORECARD_SQL = _card_sql(VACCINATION_METRICS)
LIFESTYLE_SCORECARD_SQL = _card_sql(LIFESTYLE_METRICS)


def group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst vaccinated district per state in the current round, and the gap."""
    out = groups.extremes(_current(spark, data_dir), STATE, "cv_12_23_full_vacc", DISTRICT)
    return _ordered(out, F.col("gap_within_state").desc_nulls_last(), STATE)


GROUP_EXTREMES_SQL = f"""
WITH c AS (SELECT state_name, district_name, cv_12_23_full_vacc AS v FROM district_panel
           WHERE year = '{CURRENT}' AND cv_12_23_full_vacc IS NOT NULL),
m AS (SELECT state_name, MAX(v) AS hi, MIN(v) AS lo FROM c GROUP BY state_name),
n AS (SELECT m.state_name, MAX(CASE WHEN c.v = m.hi THEN c.district_name END) AS hi_name,
             MAX(CASE WHEN c.v = m.lo THEN c.district_name END) AS lo_name
      FROM c JOIN m ON c.state_name IS NOT DISTINCT FROM m.state_name GROUP BY m.state_name)
SELECT m.state_name, n.hi_name AS best_district, m.hi AS best_vacc_pct, n.lo_name AS worst_district,
       m.lo AS worst_vacc_pct, {round_decimal("m.hi - m.lo", 2, 1)} AS gap_within_state
FROM m JOIN n ON m.state_name IS NOT DISTINCT FROM n.state_name
"""


def state_change_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every indicator's state mean between rounds, positive meaning better."""
    return change.change_long(panel(spark, data_dir), [STATE], YEAR, BASE, CURRENT, INDICATORS, polarity(spark, data_dir), 1)


def _change_long_sql(keys: str, scale: int) -> str:
    b = f"CASE WHEN l.year = '{BASE}' THEN l.value END"
    c = f"CASE WHEN l.year = '{CURRENT}' THEN l.value END"
    sel = f"{keys}, " if keys else ""
    grp = f"{keys}, " if keys else ""
    return f"""
SELECT {sel}l.indicator, {mean_rounded(b, scale)} AS base_mean, {mean_rounded(c, scale)} AS current_mean,
       CASE WHEN k.polarity = 'higher' THEN {mean_diff_rounded(c, b, scale)} ELSE {mean_diff_rounded(b, c, scale)} END
         AS improvement_points
FROM {long_panel("year, state_name")} l JOIN indicator_catalog k ON k.column_name = l.indicator
GROUP BY {grp}l.indicator, k.polarity
"""


STATE_CHANGE_ALL_SQL = _change_long_sql("l.state_name", 1)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted national mean of every indicator per round and its signed change."""
    return change.change_long(panel(spark, data_dir), [], YEAR, BASE, CURRENT, INDICATORS, polarity(spark, data_dir), 2)


NATIONAL_TREND_SQL = _change_long_sql("", 2)


def state_scorecard_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every indicator per state in each round, with the number of reporting rows."""
    return groups.scorecard_long(_two_rounds(spark, data_dir), [YEAR, STATE], INDICATORS, 1)


STATE_SCORECARD_ALL_SQL = f"""
SELECT year, state_name, indicator, COUNT(value) AS reporting, {mean_rounded("value")} AS mean_value
FROM {long_panel("year, state_name")} WHERE year IN ('{BASE}', '{CURRENT}') GROUP BY year, state_name, indicator
"""


def tier_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per institutional-birth coverage band, by state and round."""
    return scoring.band_counts(
        _two_rounds(spark, data_dir), [YEAR, STATE], "dc_insti_births", TIER_EDGES, TIER_LABELS, "coverage_tier", "district_count"
    )


def tier_case_sql(x: str) -> str:
    """SQL of the coverage band of ``x``."""
    return (
        f"CASE WHEN {x} < {TIER_EDGES[0]} THEN '{TIER_LABELS[0]}' WHEN {x} < {TIER_EDGES[1]} THEN '{TIER_LABELS[1]}' "
        f"WHEN {x} < {TIER_EDGES[2]} THEN '{TIER_LABELS[2]}' ELSE '{TIER_LABELS[3]}' END"
    )


TIER_DISTRIBUTION_BY_STATE_SQL = f"""
SELECT year, state_name, {tier_case_sql("dc_insti_births")} AS coverage_tier, COUNT(*) AS district_count
FROM district_panel WHERE year IN ('{BASE}', '{CURRENT}') AND dc_insti_births IS NOT NULL
GROUP BY ALL
"""


def group_extremes_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst district of each state on every indicator (current round), by polarity."""
    return groups.extremes_long(_current(spark, data_dir), STATE, DISTRICT, INDICATORS, polarity(spark, data_dir))


GROUP_EXTREMES_ALL_SQL = f"""
WITH c AS (SELECT state_name, district_name, indicator, value FROM {long_panel("year, state_name, district_name")}
           WHERE year = '{CURRENT}' AND value IS NOT NULL),
m AS (SELECT state_name, indicator, MAX(value) AS hi, MIN(value) AS lo FROM c GROUP BY state_name, indicator),
n AS (SELECT m.state_name, m.indicator, MAX(CASE WHEN c.value = m.hi THEN c.district_name END) AS hi_name,
             MAX(CASE WHEN c.value = m.lo THEN c.district_name END) AS lo_name
      FROM c JOIN m ON c.state_name IS NOT DISTINCT FROM m.state_name AND c.indicator = m.indicator
      GROUP BY m.state_name, m.indicator)
SELECT m.state_name, m.indicator,
       CASE WHEN k.polarity = 'higher' THEN n.hi_name ELSE n.lo_name END AS best_district,
       CASE WHEN k.polarity = 'higher' THEN m.hi ELSE m.lo END AS best_value,
       CASE WHEN k.polarity = 'higher' THEN n.lo_name ELSE n.hi_name END AS worst_district,
       CASE WHEN k.polarity = 'higher' THEN m.lo ELSE m.hi END AS worst_value,
       {round_decimal("m.hi - m.lo", 2, 1)} AS gap
FROM m JOIN n ON m.state_name IS NOT DISTINCT FROM n.state_name AND m.indicator = n.indicator
JOIN indicator_catalog k ON k.column_name = m.indicator
"""


def gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the within-state full-vaccination gap (max minus min) between rounds."""
    return groups.range_by_round(panel(spark, data_dir), STATE, YEAR, BASE, CURRENT, "cv_12_23_full_vacc")


GAP_TREND_SQL = f"""
WITH g AS (
  SELECT state_name,
         MAX(CASE WHEN year = '{BASE}' THEN cv_12_23_full_vacc END) - MIN(CASE WHEN year = '{BASE}' THEN cv_12_23_full_vacc END) AS gb,
         MAX(CASE WHEN year = '{CURRENT}' THEN cv_12_23_full_vacc END) - MIN(CASE WHEN year = '{CURRENT}' THEN cv_12_23_full_vacc END) AS gc
  FROM district_panel WHERE cv_12_23_full_vacc IS NOT NULL AND year IN ('{BASE}', '{CURRENT}') GROUP BY state_name)
SELECT state_name, {round_decimal("gb", 2, 1)} AS base_gap, {round_decimal("gc", 2, 1)} AS current_gap,
       {round_decimal("gc - gb", 2, 1)} AS gap_change
FROM g
"""


def state_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's rank by mean institutional births in both rounds and how far it moved."""
    return groups.rank_in_rounds(panel(spark, data_dir), STATE, YEAR, BASE, CURRENT, "dc_insti_births")


STATE_RANK_CHANGE_SQL = f"""
WITH m AS (
  SELECT state_name, year, SUM(dc_insti_births) / COUNT(dc_insti_births) AS mean
  FROM district_panel WHERE state_name IS NOT NULL AND year IN ('{BASE}', '{CURRENT}') AND dc_insti_births IS NOT NULL
  GROUP BY state_name, year),
r AS (SELECT state_name, year, CAST(RANK() OVER (PARTITION BY year ORDER BY mean DESC) AS INTEGER) AS rk FROM m),
b AS (SELECT state_name, rk FROM r WHERE year = '{BASE}'),
c AS (SELECT state_name, rk FROM r WHERE year = '{CURRENT}')
SELECT COALESCE(b.state_name, c.state_name) AS state_name, b.rk AS base_rank, c.rk AS current_rank,
       CAST(b.rk - c.rk AS INTEGER) AS rank_change
FROM b FULL OUTER JOIN c ON b.state_name = c.state_name
"""


def state_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and coefficient of variation per state, round and indicator."""
    return groups.dispersion(_two_rounds(spark, data_dir), [YEAR, STATE], INDICATORS)


STATE_DISPERSION_SQL = f"""
SELECT year, state_name, indicator, COUNT(value) AS n, CAST(AVG(value) AS DOUBLE) AS mean_value,
       CASE WHEN COUNT(value) >= 2 THEN STDDEV_SAMP(CAST(value AS DOUBLE)) END AS stddev_value,
       CASE WHEN COUNT(value) >= 2 AND AVG(value) <> 0 THEN STDDEV_SAMP(CAST(value AS DOUBLE)) / CAST(AVG(value) AS DOUBLE) END AS cv
FROM {long_panel("year, state_name")} WHERE year IN ('{BASE}', '{CURRENT}') GROUP BY year, state_name, indicator
"""


def state_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every indicator per state and round."""
    return groups.exact_median(_two_rounds(spark, data_dir), [YEAR, STATE], INDICATORS)


STATE_MEDIAN_SQL = f"""
SELECT year, state_name, indicator, COUNT(value) AS n,
       CAST(quantile_cont(CAST(value AS DOUBLE), 0.5) AS DECIMAL(10,3)) AS median_value
FROM {long_panel("year, state_name")} WHERE year IN ('{BASE}', '{CURRENT}') GROUP BY year, state_name, indicator
"""


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every indicator per state and round (mergeable sketches)."""
    return groups.approx_quantiles(_two_rounds(spark, data_dir), [YEAR, STATE], INDICATORS)


def approx_distinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct districts per (round, state), for very large panels."""
    return groups.approx_distinct(panel(spark, data_dir), [YEAR, STATE], CODE)


def state_infrastructure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean household amenity score per state in each round."""
    return scoring.weighted_group_mean(_two_rounds(spark, data_dir), [YEAR, STATE], AMENITY_WEIGHTS, 2)


def amenity_score_sql() -> str:
    """SQL of the unrounded amenity score (NULL as 0)."""
    return " + ".join(f"COALESCE({c}, 0) * {w}" for c, w in AMENITY_WEIGHTS.items())


STATE_INFRASTRUCTURE_INDEX_SQL = f"""
SELECT year, state_name, COUNT(*) AS districts,
       {round_ratio(f"SUM({cents(amenity_score_sql(), 4)})", "10000 * COUNT(*)", 2)} AS mean_score
FROM district_panel WHERE year IN ('{BASE}', '{CURRENT}') GROUP BY year, state_name
"""

