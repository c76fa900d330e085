"""Delivered text files: columns by name, named table, districts found by name."""

from __future__ import annotations

import os
import uuid

from panelkit.plans.jobs import load_delivered_files
from panelkit.plans.sheets import recovered_codes
from panelkit.schema import PANEL_SCHEMA, SHEET_SCHEMA
from panelkit.sources.delivered import read_delivered


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_cells_belong_to_columns_by_name(spark, scratch):
    """Made-up files: other orders, a further column, missing columns, quoted commas, quotes and line breaks."""
    _write(scratch, "a.csv", 'remarks,district_code,year,district_name\nx,7,2019-20,"A ""b"", c\nd"\n,8,2014-15,\n')
    _write(scratch, "b.csv", "year,district_code,state_name\n2019-20,9, S \n2019-20,9, S \n")
    rows = read_delivered(spark, scratch).select("source_file", "year", "state_name", "district_name", "district_code", "mc_anc_4").collect()
    assert sorted(tuple(r) for r in rows if r.source_file == "a.csv") == [
        ("a.csv", "2014-15", None, None, "8", None),
        ("a.csv", "2019-20", None, 'A "b", c\nd', "7", None),
    ]
    assert [tuple(r)[1:5] for r in rows if r.source_file == "b.csv"] == [("2019-20", " S ", None, "9")] * 2


def test_the_named_table_follows_the_newest_load(spark, scratch):
    table, files = f"lines_{uuid.uuid4().hex}", os.path.join(scratch, "in")
    os.mkdir(files)
    _write(files, "a.csv", "year,district_code,mc_anc_4\n2019-20,7,12.345\n2019-20,,1\n2013,7,1\n")
    assert [(r.source_file, r.district_code, str(r.mc_anc_4)) for r in load_delivered_files(spark, files, scratch, table).collect()] == [("a.csv", 7, "12.35")]
    _write(files, "b.csv", "district_code,year\n8,2014-15\n")
    load_delivered_files(spark, files, scratch, table)
    assert sorted(r.district_code for r in spark.table(table).collect()) == [7, 8]


def test_codes_are_recovered_by_both_names(spark):
    """Made-up lines: every way in which a code can be missing, and names in other forms."""

    def panel_row(state, district, code):
        return ("2014-15", state, district, code, *[None] * 22)

    def line(no, state, district, code, year="2019-20"):
        return ("f.csv", no, year, state, district, code, *[None] * 22, None)

    panel = spark.createDataFrame(
        [panel_row("S", "Café", 1), panel_row("S", "Café", 1), panel_row("S", "Twin", 2), panel_row("s ", "TWIN", 3), panel_row("S", None, 4), panel_row("S", "", 5)],
        PANEL_SCHEMA,
    )
    lines = [
        line(2, " s", "CAFÉ", ""),
        line(3, "S", "Cafe", None),
        line(4, "S", "Twin", "-"),
        line(5, "S", "Twin", "D3"),
        line(6, "S", "Twin", "D9"),
        line(7, "S", None, ""),
        line(8, "S", "", "D5"),
        line(9, "S", "Café", "", "2013"),
        line(10, "S", "Café", "1"),
        line(11, "S", "Café", "9" * 30),
    ]
    out = recovered_codes(spark.createDataFrame([*lines, lines[0]], SHEET_SCHEMA), panel)
    assert {r.line_no: (r.candidates, r.district_code, r.status) for r in out.collect()} == {
        2: (1, 1, "matched"),
        3: (0, None, "unmatched"),
        4: (2, None, "ambiguous"),
        5: (1, 3, "matched"),
        6: (0, None, "unmatched"),
        7: (0, None, "unmatched"),
        8: (0, None, "unmatched"),
        11: (0, None, "unmatched"),
    }
    assert out.count() == 8
