"""Conditions that separate districts with much child stunting from those with little."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.exact import exact_mean
from panelkit.operators.likeness import known
from panelkit.operators.segments import segmented
from panelkit.plans.health import CURRENT
from panelkit.plans.profiles import panel_quality_gate
from panelkit.schema import INDICATORS, YEAR
from panelkit.session import checkpointed

TARGET = "child_5_stunted"
#: Underweight is an outcome as stunting is, not a condition behind it.
CONDITIONS = [c for c in INDICATORS if c not in (TARGET, "child_5_underweight")]
MOST_SEGMENTS = 8
LEAST_SHARE = 0.01


def stunting_conditions(clean: DataFrame) -> DataFrame:
    """One row per segment of districts and indicator it has a condition on; segment 1 has the highest mean stunting.

    ``clean`` has one row per district; only those with a known stunting rate
    count.  Unknown values of other indicators take the indicator's mean.  If
    no condition separates the districts, there are no rows.
    """
    rows = clean.where(known(TARGET)).select(TARGET, *[F.when(known(c), F.col(c)).alias(c) for c in CONDITIONS])
    means = rows.agg(*[F.round(exact_mean(c), 2).alias(c) for c in CONDITIONS]).first()
    # Whole hundredths add up exactly and compare exactly.
    whole = lambda c: F.round(c * 100).cast("long")
    filled = [whole(F.coalesce(F.col(c), F.lit(means[c] or 0).cast("decimal(9,2)"))).alias(c) for c in CONDITIONS]
    segments = segmented(checkpointed(rows.select(whole(F.col(TARGET)).alias(TARGET), *filled)), CONDITIONS, TARGET, MOST_SEGMENTS, LEAST_SHARE)
    part = lambda bound: None if bound is None else bound / 100
    found = [
        (i, c, part(above), part(up_to), s.rows, s.total / s.rows / 100)
        for i, s in enumerate(segments, 1)
        for c, (above, up_to) in s.bounds.items()
    ]
    return clean.sparkSession.createDataFrame(found, "segment int, indicator string, above double, up_to double, districts long, mean_stunting double")


def stunting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to eight segments of districts whose stunting differs most, in the current round."""
    return stunting_conditions(panel_quality_gate(spark, data_dir).where(F.col(YEAR) == CURRENT))
