"""The next survey release: delivered files and corrections merged into the panel, validated and published."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import revisions as rev
from panelkit.plans.corrections import REVISION_MERGE_SQL, corrected_panel
from panelkit.plans.health import panel
from panelkit.plans.profiles import PANEL_QUALITY_GATE_SQL, clean_rows, quality_gate
from panelkit.plans.publish import Table, computed_once, publish, read_published
from panelkit.plans.sheets import CSV_INGEST_SQL, SHEET_UPSERT_PANEL_SQL, sheet_winners, upsert_sheet, with_delivered
from panelkit.plans.states import snapshot_of
from panelkit.schema import CODE, INDICATORS, PANEL_COLUMNS, PANEL_SCHEMA, YEAR
from panelkit.session import checkpointed, shared_work_dir
from panelkit.sources.sheet import accepted_lines, rejected_lines, type_sheet
from panelkit.sources.tables import read_revisions, read_sheet


def _counted(**tables: DataFrame) -> DataFrame:
    """One row per table: its name and number of rows."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_release(spark: SparkSession, panel_df: DataFrame, raw: DataFrame, feed: DataFrame, root: str) -> dict[str, DataFrame]:
    """Upsert delivered lines, apply corrections, validate; publish the release as one attempt.

    Tables: ``panel`` (one clean row per district and round), ``scorecard``,
    ``rejected_lines``, ``rejected_messages`` and ``rejected_rows`` with
    their reasons, and ``counts``.  All become visible together, so a failed
    run leaves the release before it in place.
    """
    with ExitStack() as shared:
        typed = shared.enter_context(computed_once(type_sheet(raw)))
        merged = shared.enter_context(computed_once(upsert_sheet(panel_df, accepted_lines(typed))))
        gated = shared.enter_context(computed_once(quality_gate(corrected_panel(merged, feed))))
        messages = shared.enter_context(computed_once(rev.unusable_revisions(feed, merged)))
        clean = gated.where(F.col("reason").isNull()).select(*PANEL_COLUMNS)
        rejected = gated.where(F.col("reason").isNotNull()).select("reason", "copies", *PANEL_COLUMNS)
        counts = _counted(
            panel_read=panel_df,
            lines_read=raw,
            deliveries_read=feed,
            panel_published=clean,
            lines_rejected=rejected_lines(typed),
            messages_rejected=messages,
            distinct_rows_rejected=rejected,
        )
        tables = {
            "panel": Table(clean, (), PANEL_COLUMNS, PANEL_SCHEMA),
            "scorecard": Table(snapshot_of(clean)),
            "rejected_lines": Table(rejected_lines(typed)),
            "rejected_messages": Table(messages),
            "rejected_rows": Table(rejected),
            "counts": Table(counts),
        }
        paths = publish(spark, root, "survey_release", tables)
    return {name: read_published(spark, paths[name], tables[name]) for name in tables}


def survey_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next release of the survey and return its panel."""
    inputs = panel(spark, data_dir), read_sheet(spark, data_dir), read_revisions(spark, data_dir)
    return publish_release(spark, *inputs, shared_work_dir(spark))["panel"]


# Each stage reads the one before it under the panel's name.
SURVEY_RELEASE_SQL = f"""
WITH merged AS ({SHEET_UPSERT_PANEL_SQL}),
corrected AS (WITH district_panel AS (SELECT * FROM merged) SELECT * FROM ({REVISION_MERGE_SQL}))
SELECT * FROM (WITH district_panel AS (SELECT * FROM corrected) SELECT * FROM ({PANEL_QUALITY_GATE_SQL}))
"""

LOGGED = [c for c in PANEL_COLUMNS if c not in (CODE, YEAR)]


def change_log(panel_df: DataFrame, raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Every value that the next release changes, as text, with its cause.

    A usable correction of the cell comes first, then a delivered line for the
    district and round.  What remains are rows that the panel held in several
    versions and that corrections of other cells have made equal.  A row that
    one release lacks counts as NULL in all columns.
    """
    delivered = checkpointed(sheet_winners(accepted_lines(type_sheet(raw))))
    messages = checkpointed(rev.usable_revisions(feed))
    released = rev.apply_winners(with_delivered(panel_df, delivered), rev.cell_winners(messages))
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in LOGGED])
    old, new = clean_rows(panel_df).select(CODE, YEAR, row.alias("old")), clean_rows(released).select(CODE, YEAR, row.alias("new"))
    # At most one name per indicator, however often a cell was corrected.
    corrected = messages.groupBy(CODE, YEAR).agg(F.collect_set("name").alias("corrected"))
    filed = delivered.select(CODE, YEAR, F.lit(True).alias("filed"))
    both = old.join(new, [CODE, YEAR], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in LOGGED]
    changed = both.join(corrected, [CODE, YEAR], "left").join(filed, [CODE, YEAR], "left").select(CODE, YEAR, "corrected", "filed", F.inline(F.array(*cells)))
    cause = F.when(F.array_contains("corrected", F.col("column_name")), "correction").when(F.col("filed"), "file").otherwise("conflict")
    return changed.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(CODE, YEAR, "column_name", "old_value", "new_value", cause.alias("cause"))


def release_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release notes in full: every value in which the next release differs from the clean panel of today."""
    return change_log(panel(spark, data_dir), read_sheet(spark, data_dir), read_revisions(spark, data_dir))


def _changed_sql(c: str) -> str:
    named = f"(district_code, year, '{c}') IN (SELECT (district_code, year, lower(trim(indicator))) FROM panel_revisions)" if c in INDICATORS else "FALSE"
    return f"""SELECT district_code, year, '{c}' AS column_name, CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value,
       CASE WHEN {named} THEN 'correction' WHEN (district_code, year) IN (SELECT (district_code, year) FROM f) THEN 'file' ELSE 'conflict' END AS cause
FROM o FULL JOIN n USING (district_code, year) WHERE o.{c} IS DISTINCT FROM n.{c}"""


RELEASE_CHANGE_LOG_SQL = f"""
WITH o AS MATERIALIZED ({PANEL_QUALITY_GATE_SQL}),
n AS MATERIALIZED ({SURVEY_RELEASE_SQL}),
f AS MATERIALIZED (SELECT DISTINCT district_code, year FROM ({CSV_INGEST_SQL}))
{" UNION ALL ".join(_changed_sql(c) for c in LOGGED)}
"""
