"""Survey constants shared by the reports: rounds, rules, bands, weights, polarity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.schema import BASE_ROUND, CURRENT_ROUND, INDICATORS
from panelkit.sources.tables import read_catalog, read_panel

BASE = BASE_ROUND
CURRENT = CURRENT_ROUND

# Five health thresholds of the risk screen: (column, comparison, threshold).
RISK_RULES = (
    ("dc_insti_births", "<", 70),
    ("mc_anc_4", "<", 50),
    ("cv_12_23_full_vacc", "<", 60),
    ("child_5_stunted", ">", 40),
    ("child_5_underweight", ">", 35),
)
RISK_MIN_SCORE = 3

# Institutional-birth coverage bands: upper edges and labels (inner spaces are part of the labels).
TIER_EDGES = (50, 75, 90)
TIER_LABELS = (
    "1 - Low        (Below 50%)",
    "2 - Medium     (50% - 75%)",
    "3 - High       (75% - 90%)",
    "4 - Very High  (Above 90%)",
)

# Household amenity weights of the infrastructure score.
AMENITY_WEIGHTS = {
    "pop_hh_elec": Decimal("0.25"),
    "pop_hh_dw": Decimal("0.30"),
    "pop_hh_sf": Decimal("0.25"),
    "hh_iodized_salt": Decimal("0.10"),
    "hh_hlth_ins_fs": Decimal("0.10"),
}

# Composite change: gain alias -> (column, higher is better).
COMPOSITE_GAINS = {
    "insti_births_gain": ("dc_insti_births", True),
    "anc4_gain": ("mc_anc_4", True),
    "vacc_gain": ("cv_12_23_full_vacc", True),
    "stunted_reduction": ("child_5_stunted", False),
}

# Screen of states with high institutional births yet high stunting.
ANOMALY_BIRTHS_ABOVE = Decimal(80)
ANOMALY_STUNTING_ABOVE = Decimal(35)

# District looked up by the single-district profile.
PROFILE_DISTRICT = "Velampur"


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey panel of ``data_dir``."""
    return read_panel(spark, data_dir)


def polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``indicator, higher`` for the panel's indicators, at most one row each.

    Restricted to the 22 panel columns and reduced per name, so its size is
    bounded by the panel's width whatever the catalog holds; safe to broadcast.
    """
    cat = read_catalog(spark, data_dir).where(F.col("column_name").isin(list(INDICATORS)))
    return cat.groupBy(F.col("column_name").alias("indicator")).agg(
        F.max(F.col("polarity") == F.lit("higher")).alias("higher")
    )


def bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``indicator, min_valid, max_valid`` for the panel's indicators, at most one row each."""
    cat = read_catalog(spark, data_dir).where(F.col("column_name").isin(list(INDICATORS)))
    return cat.groupBy(F.col("column_name").alias("indicator")).agg(
        F.min("min_valid").alias("min_valid"), F.max("max_valid").alias("max_valid")
    )
