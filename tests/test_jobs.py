"""Publishing jobs: the published table equals its report's SQL and follows the current input."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from compare import compare_report
from panelkit.plans import jobs
from panelkit.schema import INDICATORS, PANEL_SCHEMA


def test_ingest_quarantines_with_reasons(spark, data_root, scratch):
    from panelkit.sources.tables import read_sheet

    out = jobs.publish_sheet_ingest(spark, read_sheet(spark, os.path.join(data_root, "odd")), scratch)
    reasons = {r.reject_reason for r in out["quarantine"].select("reject_reason").distinct().collect()}
    assert reasons and None not in reasons
    assert out["lines"].count() + out["quarantine"].count() <= read_sheet(spark, os.path.join(data_root, "odd")).count()


def test_long_panel_is_written_without_moving_rows(spark, scratch, monkeypatch):
    row = lambda code, value: ("2014-15", "Ash", "North", code, *[value] * len(INDICATORS))
    panel_df = spark.createDataFrame([row(1, Decimal("2.50")), row(1, Decimal("2.50")), row(None, None)], PANEL_SCHEMA)

    def moved(*_):
        raise AssertionError("long rows are moved before they are written")

    monkeypatch.setattr(type(panel_df), "hint", moved)
    got = jobs.publish_long_panel(spark, panel_df, scratch)["long"].groupBy("indicator", "district_code", "value").count().collect()
    assert {tuple(r) for r in got} == {x for c in INDICATORS for x in ((c, 1, Decimal("2.50"), 2), (c, None, None, 1))}
