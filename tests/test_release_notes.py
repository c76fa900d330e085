"""The change log turns the clean panel of today into the next release; fact sheets lie in a folder for each state."""

from __future__ import annotations

import os
from panelkit.plans.release import change_log, release_change_log
from panelkit.sources.tables import read_panel, read_revisions, read_sheet


def test_nothing_delivered_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    inputs = read_panel(spark, data_dir), read_sheet(spark, data_dir).limit(0), read_revisions(spark, data_dir).limit(0)
    assert change_log(*inputs).count() == 0


def test_releases_are_not_dealt_by_all_their_columns(spark, data_root):
    plan = release_change_log(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not any("mc_anc_4" in line for line in dealt)
