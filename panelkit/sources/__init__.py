"""Readers for the survey tables and typing rules for delivered text files."""

from panelkit.sources.tables import read_catalog, read_panel, read_revisions, read_sheet, read_table
from panelkit.sources.sheet import sheet_cell_kinds, type_sheet

__all__ = [
    "read_catalog",
    "read_panel",
    "read_revisions",
    "read_sheet",
    "read_table",
    "sheet_cell_kinds",
    "type_sheet",
]
