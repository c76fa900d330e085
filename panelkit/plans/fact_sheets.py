"""A fact sheet for every district: each indicator in both rounds, and how the district stands."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.exact import signed_gain
from panelkit.operators.likeness import known
from panelkit.operators.reshape import pivot_rounds
from panelkit.plans.health import BASE, CURRENT
from panelkit.plans.profiles import PANEL_QUALITY_GATE_SQL, panel_quality_gate
from panelkit.plans.publish import Table, publish, read_published
from panelkit.plans.sqltext import mean_rounded
from panelkit.schema import CODE, DISTRICT, INDICATORS, STATE, YEAR
from panelkit.session import shared_work_dir, stored
from panelkit.sources.tables import read_catalog

SHEET_COLUMNS = [
    CODE, STATE, DISTRICT, "indicator", "label", "base_value", "current_value", "improvement",
    "state_mean", "national_mean", "state_districts", "state_rank",
]


#: Districts that are compared with their state's values at once, and that one task writes.
SLICE, TASK = 15_000, 30_000
PLACED = "code long, state string, district string, base array<int>, current array<int>, ranks array<long>, means array<int>, counts array<long>"


def _placed(higher: list[bool]):
    """A function that adds ranks and state means to districts of one state, given how often the state has each value."""
    width = len(higher)

    def place(districts: pa.Table, values: pa.Table) -> pa.Table:
        fields = ["code", "state", "district", "base", "current"]
        n, indicators, found, times = len(districts), *(values.column(c).to_numpy() for c in ("indicator", "value", "n"))
        current = pc.list_flatten(districts.column("current")).to_numpy().reshape(n, width)
        ranks, means, counts = np.zeros((n, width), np.int64), np.full((n, width), -1, np.int32), np.zeros((n, width), np.int64)
        for i in range(width):
            at = indicators == i
            order = np.argsort(found[at])
            value, held = found[at][order], np.append(0, np.cumsum(times[at][order]))
            below, upto = (held[np.searchsorted(value, current[:, i], side)] for side in ("left", "right"))
            ranks[:, i] = np.where(current[:, i] < 0, 0, 1 + (held[-1] - upto if higher[i] else below))
            counts[:, i] = held[-1]
            if held[-1]:
                means[:, i] = (2 * (value.astype(np.int64) @ times[at][order]) + 10 * held[-1]) // (20 * held[-1])
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), width).cast(pa.list_(t)) for a, t in ((ranks, pa.int64()), (means, pa.int32()), (counts, pa.int64()))]
        return pa.table([*(districts.column(c) for c in fields), *lists], [*fields, "ranks", "means", "counts"])

    return place


def fact_sheets(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per district measured in the current round and indicator.

    ``clean`` has at most one row per district and round.  Values outside 0 to
    100 count as missing.  Districts move as one row, with their values in
    hundredths (-1 if missing), and are cut into single indicators at the very
    end.  Ranks and means come from the number of districts at each value, at
    most 10,001 in a state, so no task holds all of a state's districts.
    """
    listed = catalog.where(F.col("column_name").isin(*INDICATORS)).groupBy(F.col("column_name").alias("indicator"))
    directions = {r["indicator"]: r for r in listed.agg(F.max("label").alias("label"), F.max(F.col("polarity") == "higher").alias("higher")).collect()}
    names = [c for c in INDICATORS if c in directions]
    higher = [bool(directions[c]["higher"]) for c in names]
    usable = clean.select(YEAR, STATE, DISTRICT, CODE, *[F.when(known(c), F.col(c)).alias(c) for c in names])
    wide = pivot_rounds(usable.withColumn("present", F.lit(1)), CODE, YEAR, {BASE: "base", CURRENT: "current"}, [*names, "present"], [STATE, DISTRICT], "current")
    hundredths = lambda suffix: F.array(*[F.coalesce((F.col(f"{c}_{suffix}") * 100).cast("int"), F.lit(-1)) for c in names]).cast("array<int>").alias(suffix)
    state_key = F.coalesce(F.concat(F.lit("="), STATE), F.lit("")).alias("key")
    measured = wide.where(F.col("present_current") == 1)
    districts = stored(measured.select(state_key, F.col(CODE).alias("code"), F.col(STATE).alias("state"), F.col(DISTRICT).alias("district"), hundredths("base"), hundredths("current")))

    # One row for the country, and one per state with the number of its slices.
    each = [F.when(F.col("current")[i] >= 0, F.col("current")[i].cast("long")) for i in range(len(names))]
    size, *sums = districts.agg(F.count(F.lit(1)), *[f(c) for c in each for f in (F.sum, F.count)]).first()
    slices = F.broadcast(districts.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")))
    tasks = -(-size // TASK) or 1
    values = districts.select("key", F.posexplode("current").alias("indicator", "value")).where(F.col("value") >= 0)
    counted = values.groupBy("key", "indicator", "value").agg(F.count(F.lit(1)).alias("n")).join(slices, "key")
    counted = counted.select(F.col("key").alias("of_key"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("of_slice"), "indicator", "value", "n")
    sliced = districts.join(slices, "key").withColumn("slice", F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")).drop("slices")
    left, right = (df.repartition(tasks, *by).groupBy(*by) for df, by in ((sliced, ["key", "slice"]), (counted, ["of_key", "of_slice"])))
    placed = left.cogroup(right).applyInArrow(_placed(higher), PLACED)

    national = [(2 * total + 10 * n) // (20 * n) if n else -1 for total, n in zip(sums[::2], sums[1::2])]
    of_indicator = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("i")]
    exact = lambda c, kind, parts: F.when(c >= 0, (c / F.lit(Decimal(parts))).cast(kind))
    single = placed.select("code", "state", "district", F.posexplode(F.arrays_zip("base", "current", "ranks", "means", "counts")).alias("i", "c"))
    valued = single.select("*", exact(F.col("c.base"), "decimal(9,2)", 100).alias("base_value"), exact(F.col("c.current"), "decimal(9,2)", 100).alias("current_value"))
    return valued.select(
        F.col("code").alias(CODE),
        F.col("state").alias(STATE),
        F.col("district").alias(DISTRICT),
        of_indicator(names, "string").alias("indicator"),
        of_indicator([directions[c]["label"] for c in names], "string").alias("label"),
        "base_value",
        "current_value",
        signed_gain("base_value", "current_value", of_indicator(higher, "boolean")).cast("decimal(10,2)").alias("improvement"),
        exact(F.col("c.means"), "decimal(10,1)", 10).alias("state_mean"),
        exact(of_indicator(national, "int"), "decimal(10,1)", 10).alias("national_mean"),
        F.col("c.counts").alias("state_districts"),
        F.when(F.col("c.ranks") > 0, F.col("c.ranks")).alias("state_rank"),
    )


def publish_fact_sheets(spark: SparkSession, clean: DataFrame, catalog: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the sheets with a folder for each state, so that it can be handed over by itself.

    Folders are named by the start of the state's name and a hash of all of
    it, as names can be missing, empty or too long for a folder.
    """
    folder = F.concat_ws("-", F.substring(STATE, 1, 40), F.lower(F.hex(F.xxhash64(STATE))))
    tables = {"sheets": Table(fact_sheets(clean, catalog).withColumn("state_folder", folder), ["state_folder"], SHEET_COLUMNS, together=True)}
    paths = publish(spark, root, "fact_sheets", tables)
    return {name: read_published(spark, paths[name], tables[name]) for name in tables}


def district_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact sheets of all districts measured in the current round."""
    return publish_fact_sheets(spark, panel_quality_gate(spark, data_dir, [CODE]), read_catalog(spark, data_dir), shared_work_dir(spark))["sheets"]


def _sheet_sql(c: str) -> str:
    return f"""SELECT n.district_code, n.state_name, n.district_name, '{c}' AS indicator,
       CASE WHEN b.{c} BETWEEN 0 AND 100 THEN b.{c} END AS base_value, CASE WHEN n.{c} BETWEEN 0 AND 100 THEN n.{c} END AS current_value
FROM n LEFT JOIN b ON b.district_code = n.district_code"""


DISTRICT_FACT_SHEETS_SQL = f"""
WITH c AS ({PANEL_QUALITY_GATE_SQL}),
b AS (SELECT * FROM c WHERE year = '{BASE}'),
n AS (SELECT * FROM c WHERE year = '{CURRENT}'),
l AS ({" UNION ALL ".join(_sheet_sql(c) for c in INDICATORS)}),
d AS (SELECT l.*, label, CASE polarity WHEN 'higher' THEN 1 ELSE -1 END AS d FROM l JOIN indicator_catalog ON column_name = indicator),
s AS (SELECT state_name, indicator, {mean_rounded("current_value", 1)} AS state_mean, COUNT(current_value) AS state_districts FROM l GROUP BY state_name, indicator),
t AS (SELECT indicator, {mean_rounded("current_value", 1)} AS national_mean FROM l GROUP BY indicator)
SELECT district_code, d.state_name, district_name, indicator, label, base_value, current_value, CAST((current_value - base_value) * d AS DECIMAL(10,2)) AS improvement,
       state_mean, national_mean, state_districts,
       CASE WHEN current_value IS NOT NULL THEN RANK() OVER (PARTITION BY d.state_name, indicator ORDER BY current_value * d DESC NULLS LAST) END AS state_rank
FROM d JOIN s USING (indicator) JOIN t USING (indicator) WHERE d.state_name IS NOT DISTINCT FROM s.state_name
"""
