"""Column names, types and round labels of the district health survey panel."""

from __future__ import annotations

from pyspark.sql import types as T

YEAR = "year"
STATE = "state_name"
DISTRICT = "district_name"
CODE = "district_code"

# The two survey rounds: base and current.
BASE_ROUND = "2014-15"
CURRENT_ROUND = "2019-20"

# The 22 indicator columns of the survey panel, in table order (percentages).
INDICATORS = (
    "dc_insti_births",
    "mc_anc_4",
    "births_skill_personnel",
    "cv_12_23_full_vacc",
    "cv_12_23_bcg",
    "cv_12_23_polio",
    "cv_12_23_dpt",
    "child_5_stunted",
    "child_5_underweight",
    "cfp_bf_6mon",
    "bf_6_23_ad_deit",
    "wom_15_49_anaemic",
    "tobaco_men_15",
    "alcohol_men_15",
    "men_bp_mild",
    "men_bp_sev",
    "men_bp_ele_med",
    "pop_hh_elec",
    "pop_hh_dw",
    "pop_hh_sf",
    "hh_iodized_salt",
    "hh_hlth_ins_fs",
)

DIMENSIONS = (YEAR, STATE, DISTRICT, CODE)
PANEL_COLUMNS = DIMENSIONS + INDICATORS

VALUE_TYPE = T.DecimalType(9, 2)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(YEAR, T.StringType()),
        T.StructField(STATE, T.StringType()),
        T.StructField(DISTRICT, T.StringType()),
        T.StructField(CODE, T.LongType()),
    ]
    + [T.StructField(c, VALUE_TYPE) for c in INDICATORS]
)

# Delivered text files carry every panel column as text, plus a free-text note.
SHEET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PANEL_COLUMNS]
    + [T.StructField("remarks", T.StringType())]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField(CODE, T.LongType()),
        T.StructField(YEAR, T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("value", VALUE_TYPE),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("indicator_id", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("polarity", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("min_valid", VALUE_TYPE),
        T.StructField("max_valid", VALUE_TYPE),
    ]
)
