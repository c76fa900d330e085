"""Reports that compare districts over all indicators: estimated values, peers, types and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.likeness import estimated, known, nearest_rows, standardised, typed_rows
from panelkit.operators.outliers import unusual_rows
from panelkit.plans.health import CURRENT
from panelkit.plans.profiles import panel_quality_gate
from panelkit.schema import CODE, INDICATORS, YEAR
from panelkit.session import checkpointed

PEERS = 5
TYPES = 6


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of every indicator value of the clean panel, made without the value itself."""
    rows = estimated(checkpointed(panel_quality_gate(spark, data_dir)), INDICATORS, YEAR)
    cells = [
        F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value"), known(c).alias("known"), F.col("estimates")[i].alias("estimate"))
        for i, c in enumerate(INDICATORS)
    ]
    return rows.select(CODE, YEAR, F.inline(F.array(*cells)))


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's standardised indicators ``z`` in the current round."""
    clean = checkpointed(panel_quality_gate(spark, data_dir).where(F.col(YEAR) == CURRENT))
    return checkpointed(standardised(clean, INDICATORS).select(CODE, "z"))


def district_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five districts most like each district."""
    return nearest_rows(current_profiles(spark, data_dir), CODE, "z", PEERS).withColumnRenamed("peer", "peer_code")


def district_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """All districts in six types with similar indicators."""
    return typed_rows(current_profiles(spark, data_dir), CODE, "z", TYPES)


def district_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each district is over all indicators together, to check the first ones for data errors."""
    return unusual_rows(current_profiles(spark, data_dir), CODE, "z")
