"""Batch jobs that publish tables: typed sheets, corrected panel, upserted panel, clean panel.

Each ``publish_*`` function takes its input DataFrames and an output root and
returns the published tables read back.  Each ``*_job`` function takes
``(spark, data_dir)``, reads the inputs, publishes under the cluster's shared
folder (``spark.checkpoint.dir``) and returns the job's main table.  Every call
computes its result from the current input and publishes it as a new attempt
(see ``panelkit.plans.publish``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators import revisions as rev
from panelkit.operators.reshape import pivot_rounds
from panelkit.operators.scoring import weighted_rows
from panelkit.plans.health import AMENITY_WEIGHTS, BASE, CURRENT, panel
from panelkit.plans.profiles import quality_gate
from panelkit.plans.publish import Table, computed_once, publish, read_published
from panelkit.plans.sheets import sheet_winners
from panelkit.schema import CODE, DISTRICT, INDICATORS, PANEL_COLUMNS, PANEL_SCHEMA, STATE, VALUE_TYPE, YEAR
from panelkit.session import shared_work_dir
from panelkit.sources.delivered import read_delivered
from panelkit.sources.sheet import accepted_lines, filled_cells, null_cell_counts, rejected_lines, type_lines, type_sheet
from panelkit.sources.tables import read_revisions, read_sheet

LINE_COLUMNS = ["source_file", "line_no", *PANEL_COLUMNS]
LINE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *PANEL_SCHEMA.fields])


def round_partition(c: str = YEAR) -> F.Column:
    """Partition value of a round label: the label for the two rounds, else ``other``."""
    return F.when(F.col(c).isin(BASE, CURRENT), F.col(c)).otherwise(F.lit("other"))


def _published(spark: SparkSession, paths: dict[str, str], tables: dict[str, Table]) -> dict[str, DataFrame]:
    return {name: read_published(spark, paths[name], tables[name]) for name in tables}


def publish_sheet_ingest(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Type delivered lines; publish accepted lines by round, rejected lines with a reason, NULLed-cell counts."""
    with computed_once(type_sheet(raw, [filled_cells().alias("filled")])) as typed:
        tables = {
            "lines": Table(accepted_lines(typed).drop("filled"), [YEAR], LINE_COLUMNS, LINE_SCHEMA),
            "quarantine": Table(rejected_lines(typed).select("source_file", "line_no", "reject_reason", *PANEL_COLUMNS)),
            "nulled_cells": Table(null_cell_counts(typed)),
        }
        paths = publish(spark, root, "sheet_ingest", tables)
    return _published(spark, paths, tables)


def sheet_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered text files into the typed panel schema; rejected lines are quarantined."""
    return publish_sheet_ingest(spark, read_sheet(spark, data_dir), shared_work_dir(spark))["lines"]


def publish_revision_merge(spark: SparkSession, panel_df: DataFrame, feed_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Apply the correction feed; publish the corrected panel, the cell sources and the quarantine."""
    with computed_once(rev.cell_winners(rev.usable_revisions(feed_df))) as winners:
        tables = {
            "corrected_panel": Table(rev.apply_winners(panel_df, winners), (), PANEL_COLUMNS, PANEL_SCHEMA),
            "cell_sources": Table(winners.select(CODE, YEAR, "indicator", "revision_id", "revised_at", "value", "revision_count")),
            "quarantine": Table(rev.unusable_revisions(feed_df, panel_df)),
        }
        paths = publish(spark, root, "revision_merge", tables)
    return _published(spark, paths, tables)


def revision_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the survey panel with the correction feed applied and return it."""
    out = publish_revision_merge(spark, panel(spark, data_dir), read_revisions(spark, data_dir), shared_work_dir(spark))
    return out["corrected_panel"]


def publish_sheet_upsert(spark: SparkSession, panel_df: DataFrame, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Upsert typed sheet rows into the panel; publish the merged panel and inserted/replaced key counts."""
    winners = sheet_winners(accepted_lines(type_sheet(raw)))
    keys = winners.select(F.col(CODE).alias("__code"), F.col(YEAR).alias("__year"))
    on = (F.col(CODE) == F.col("__code")) & (F.col(YEAR) == F.col("__year"))
    merged = panel_df.join(keys, on, "left_anti").select(*PANEL_COLUMNS).unionByName(winners)
    panel_keys = panel_df.where(F.col(CODE).isNotNull()).select(CODE, YEAR).distinct()
    flagged = winners.select(CODE, YEAR).join(panel_keys.withColumn("__known", F.lit(True)), [CODE, YEAR], "left")
    counts = flagged.agg(
        F.count_if(F.col("__known").isNull()).alias("inserted_keys"), F.count_if(F.col("__known")).alias("replaced_keys")
    )
    tables = {
        "merged_panel": Table(merged, (), PANEL_COLUMNS, PANEL_SCHEMA),
        "key_counts": Table(counts),
    }
    paths = publish(spark, root, "sheet_upsert", tables)
    return _published(spark, paths, tables)


def sheet_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel with the delivered files' rows upserted by district and round."""
    return publish_sheet_upsert(spark, panel(spark, data_dir), read_sheet(spark, data_dir), shared_work_dir(spark))["merged_panel"]


def publish_quality_gate(spark: SparkSession, panel_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish one clean row per (district, round) by round, the quarantined rows with reasons, counts per reason."""
    with computed_once(quality_gate(panel_df)) as gated:
        quarantined = gated.where(F.col("reason").isNotNull())
        tables = {
            "clean": Table(gated.where(F.col("reason").isNull()).select(*PANEL_COLUMNS), [YEAR], PANEL_COLUMNS, PANEL_SCHEMA),
            "quarantine": Table(quarantined.select("reason", "copies", *PANEL_COLUMNS)),
            "reason_counts": Table(
                quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("rows"))
            ),
        }
        paths = publish(spark, root, "quality_gate", tables)
    return _published(spark, paths, tables)


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validated panel (one clean row per district and round) and return it."""
    return publish_quality_gate(spark, panel(spark, data_dir), shared_work_dir(spark))["clean"]


SCORED_COLUMNS = [YEAR, STATE, DISTRICT, CODE, "infrastructure_score"]


def publish_weighted_index(spark: SparkSession, panel_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish every row's amenity score, partitioned by round (other labels under ``other``)."""
    scored = weighted_rows(panel_df, AMENITY_WEIGHTS, [YEAR, STATE, DISTRICT, CODE], "infrastructure_score")
    tables = {"scored": Table(scored.withColumn("round_part", round_partition()), ["round_part"], SCORED_COLUMNS)}
    paths = publish(spark, root, "weighted_index", tables)
    return _published(spark, paths, tables)


def weighted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the amenity score of every panel row."""
    return publish_weighted_index(spark, panel(spark, data_dir), shared_work_dir(spark))["scored"]


LONG_COLUMNS = [YEAR, STATE, DISTRICT, CODE, "indicator", "value"]
LONG_SCHEMA = T.StructType(
    [*PANEL_SCHEMA.fields[:4], T.StructField("indicator", T.StringType()), T.StructField("value", VALUE_TYPE)]
)


def publish_long_panel(spark: SparkSession, panel_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the panel in long form, partitioned by indicator.

    Each indicator is written from its own column, so the long rows, many
    times the panel, are neither moved nor sorted.
    """
    parts = {c: panel_df.select(YEAR, STATE, DISTRICT, CODE, F.col(c).alias("value")) for c in INDICATORS}
    tables = {"long": Table(parts, ["indicator"], LONG_COLUMNS, LONG_SCHEMA)}
    paths = publish(spark, root, "long_panel", tables)
    return _published(spark, paths, tables)


def long_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the panel as one row per district, round and indicator."""
    return publish_long_panel(spark, panel(spark, data_dir), shared_work_dir(spark))["long"]


def publish_round_pivot(spark: SparkSession, panel_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish one wide row per district with base and current values side by side."""
    wide = pivot_rounds(panel_df, CODE, YEAR, {BASE: "2014", CURRENT: "2019"}, INDICATORS, [STATE, DISTRICT], prefer_suffix="2019")
    tables = {"wide": Table(wide)}
    paths = publish(spark, root, "round_pivot", tables)
    return _published(spark, paths, tables)


def round_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide base-versus-current table."""
    return publish_round_pivot(spark, panel(spark, data_dir), shared_work_dir(spark))["wide"]


def publish_feed_dedup(spark: SparkSession, feed_df: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the correction feed reduced to one row per message."""
    tables = {"messages": Table(rev.dedup_messages(feed_df))}
    paths = publish(spark, root, "feed_dedup", tables)
    return _published(spark, paths, tables)


def feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the deduplicated correction feed."""
    return publish_feed_dedup(spark, read_revisions(spark, data_dir), shared_work_dir(spark))["messages"]


def load_delivered_files(spark: SparkSession, folder: str, root: str, table: str) -> DataFrame:
    """Type a folder of delivered CSV files and save the accepted lines as the named table ``table``.

    Rejected lines are published beside them with their reason.  The table
    points to the newest load; a load that fails leaves it as it was, and
    the files of earlier loads stay.
    """
    with computed_once(type_lines(read_delivered(spark, folder), ["source_file"])) as typed:
        tables = {"lines": Table(accepted_lines(typed)), "quarantine": Table(rejected_lines(typed))}
        paths = publish(spark, root, "delivered_files", tables)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{paths['lines']}'")
    else:
        spark.catalog.createTable(table, path=paths["lines"], source="parquet", schema=typed.drop("reject_reason").schema)
    return spark.table(table)
