"""Reports that weight district percentages by the people or households they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.reshape import stack_indicators
from panelkit.operators.standings import row_standings
from panelkit.plans.health import CURRENT, polarity
from panelkit.plans.profiles import PANEL_QUALITY_GATE_SQL, panel_quality_gate
from panelkit.plans.sqltext import cents, round_ratio
from panelkit.schema import CODE, INDICATORS, STATE, YEAR
from panelkit.session import checkpointed
from panelkit.sources.tables import read_table

COUNTS = ["women", "men", "children", "households"]


def weight_of(indicator: str) -> str:
    """The population column that an indicator's percentage refers to."""
    if indicator in ("dc_insti_births", "mc_anc_4", "births_skill_personnel", "wom_15_49_anaemic"):
        return "women"
    if indicator.startswith(("tobaco_men", "alcohol_men", "men_bp_")):
        return "men"
    return "households" if indicator.startswith(("pop_hh_", "hh_")) else "children"


def with_population(spark: SparkSession, data_dir: str, clean: DataFrame) -> DataFrame:
    """Each clean row with its district's counts of the same round; NULL where there are none."""
    people = read_table(spark, data_dir, "district_population").groupBy(F.col(CODE).alias("__code"), F.col(YEAR).alias("__year")).agg(*(F.max(c).alias(c) for c in COUNTS))
    return clean.join(people, (clean[CODE] == people["__code"]) & (clean[YEAR] == people["__year"]), "left")


def state_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted rate of every indicator per state and round.

    Each district counts once per round, with its clean row.  Values without a
    positive weight don't count.
    """
    rows = with_population(spark, data_dir, panel_quality_gate(spark, data_dir))
    aggs = []
    for c in INDICATORS:
        weight = F.when(F.col(c).isNotNull() & (F.col(weight_of(c)) > 0), F.col(weight_of(c)))
        hundredths = (F.col(c) * 100).cast("decimal(12,0)")
        aggs += [F.count(weight).alias(f"n__{c}"), F.coalesce(F.sum(weight), F.lit(0)).alias(f"p__{c}"), F.sum(hundredths * weight).alias(f"t__{c}")]
    long = stack_indicators(rows.groupBy(YEAR, STATE).agg(*aggs), [YEAR, STATE], {"districts": "n__{}", "population": "p__{}", "total": "t__{}"}, INDICATORS)
    # Whole numbers only, so that a half is never lost to a rounded quotient.
    tenths = F.when(F.col("population") > 0, F.expr("sign(total) * ((2 * abs(total) + 10 * population) div (20 * population))"))
    return long.select(YEAR, STATE, "indicator", "districts", "population", (tenths / 10).cast("decimal(10,1)").alias("weighted_rate"))


def _rate_sql(c: str) -> str:
    w = f"CASE WHEN {c} IS NOT NULL AND {weight_of(c)} > 0 THEN {weight_of(c)} END"
    return f"""SELECT year, state_name, '{c}' AS indicator, COUNT({w}) AS districts, CAST(COALESCE(SUM({w}), 0) AS BIGINT) AS population,
       CASE WHEN SUM({w}) > 0 THEN {round_ratio(f"SUM({cents(c, 2)} * ({w}))", f"100 * SUM({w})", 1)} END AS weighted_rate
FROM r GROUP BY year, state_name"""


STATE_WEIGHTED_RATES_SQL = f"""
WITH c AS ({PANEL_QUALITY_GATE_SQL}),
p AS (SELECT DISTINCT district_code, year, women, men, children, households FROM district_population),
r AS (SELECT c.*, p.* EXCLUDE (district_code, year) FROM c LEFT JOIN p ON c.district_code = p.district_code AND c.year = p.year)
{" UNION ALL ".join(_rate_sql(c) for c in INDICATORS)}
"""


def burden(rows: DataFrame, directions: DataFrame) -> DataFrame:
    """People affected by each indicator in each district, ranked, with the share that the worst districts hold.

    ``rows`` has one row per district with its population counts.  Values
    outside 0 to 100 or without people don't count.  People are added up in
    ten-thousandths, so that ranks and shares are exact.
    """
    cells = [F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value"), F.col(weight_of(c)).alias("population")) for c in INDICATORS]
    long = rows.select(CODE, STATE, F.inline(F.array(*cells))).where(F.col("value").between(0, 100) & (F.col("population") > 0))
    hundredths = (F.col("value") * 100).cast("long")
    part = F.when(F.col("higher"), 10_000 - hundredths).otherwise(hundredths)  # of ten thousand people
    found = long.join(F.broadcast(directions), "indicator").select("indicator", CODE, STATE, "population", part.cast("int").alias("part"))
    amount = F.col("population") * F.col("part")
    return row_standings(found, "indicator", amount).select(
        "indicator",
        CODE,
        STATE,
        "population",
        F.expr("(population * part + 5000) div 10000").alias("affected"),
        (F.col("ahead") + 1).alias("burden_rank"),
        F.when(F.col("total") > 0, F.col("reached").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
    )


def burden_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every indicator, the districts by number of people affected in the current round, to target programmes."""
    clean = panel_quality_gate(spark, data_dir).where(F.col(YEAR) == CURRENT)
    return burden(checkpointed(with_population(spark, data_dir, clean)), polarity(spark, data_dir))


def _burden_sql(c: str) -> str:
    return f"SELECT '{c}' AS indicator, district_code, state_name, {weight_of(c)} AS population, {cents(c)} AS hundredths FROM r WHERE {c} BETWEEN 0 AND 100 AND {weight_of(c)} > 0"


BURDEN_RANKING_SQL = f"""
WITH c AS ({PANEL_QUALITY_GATE_SQL}),
p AS (SELECT DISTINCT district_code, year, women, men, children, households FROM district_population),
r AS (SELECT c.*, p.* EXCLUDE (district_code, year) FROM c JOIN p ON c.district_code = p.district_code AND c.year = p.year WHERE c.year = '{CURRENT}'),
l AS ({" UNION ALL ".join(_burden_sql(c) for c in INDICATORS)}),
a AS (SELECT l.*, population * CASE polarity WHEN 'higher' THEN 10000 - hundredths ELSE hundredths END AS amount
      FROM l JOIN indicator_catalog ON column_name = indicator)
SELECT indicator, district_code, state_name, population, CAST((amount + 5000) // 10000 AS BIGINT) AS affected,
       RANK() OVER (PARTITION BY indicator ORDER BY amount DESC) AS burden_rank,
       CASE WHEN SUM(amount) OVER (PARTITION BY indicator) > 0
            THEN CAST(SUM(amount) OVER (PARTITION BY indicator ORDER BY amount DESC) AS DOUBLE) / SUM(amount) OVER (PARTITION BY indicator) END AS cumulative_share
FROM a
"""
