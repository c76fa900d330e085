"""Typing rules for survey results delivered as text files.

Cells arrive exactly as typed.  A cell is trimmed of white space; a code is
accepted only as ASCII digits; an indicator only as a plain decimal number
(optional minus, digits, optional point and digits), rounded half away from
zero to two places.  Anything else (``*``, ``NaN``, ``NA``, ``-``, values in
parentheses, decimal commas, trailing ``%``) becomes NULL.  Lines that repeat
the header are dropped; lines without a usable code or round are rejected.
All rules are built-in expressions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.schema import BASE_ROUND, CODE, CURRENT_ROUND, DIMENSIONS, INDICATORS, PANEL_COLUMNS, VALUE_TYPE, YEAR

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
ASCII_DIGITS = r"^[0-9]+$"
SUPPRESSED = "*"


def trimmed(c: str) -> Column:
    """The cell with leading and trailing white space removed."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _text(c: str) -> Column:
    t = trimmed(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def _code(c: str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(ASCII_DIGITS), t.try_cast("bigint"))


def _number(c: str) -> Column:
    # Only the first three decimals decide rounding half away from zero to two
    # places, so the cell is cut there before the cast: no early rounding.
    t = trimmed(c)
    cut = F.regexp_replace(t, r"^(-?[0-9]+(\.[0-9]{1,3})?)[0-9]*$", "$1")
    return F.when(t.rlike(PLAIN_NUMBER), F.round(cut.try_cast("decimal(38,3)"), 2).try_cast(VALUE_TYPE))


def is_header(columns: Sequence[str] = PANEL_COLUMNS) -> Column:
    """True for a line whose every cell equals its own column name (a repeated header)."""
    cond = None
    for c in columns:
        eq = F.coalesce(trimmed(c) == F.lit(c), F.lit(False))
        cond = eq if cond is None else cond & eq
    return cond


def type_lines(lines: DataFrame, keep: Sequence[str | Column], rounds: Sequence[str] = (BASE_ROUND, CURRENT_ROUND)) -> DataFrame:
    """Typed form of every line that isn't a header copy: ``keep``, the 26 panel columns, reject_reason.

    ``reject_reason`` is NULL for an accepted line, else ``null_code`` or
    ``bad_year``.  ``keep`` may hold expressions over the cells as delivered.
    """
    typed = lines.where(~is_header()).select(
        *keep,
        *[_text(c).alias(f"t__{c}") for c in DIMENSIONS if c != CODE],
        _code(CODE).alias(f"t__{CODE}"),
        *[_number(c).alias(f"t__{c}") for c in INDICATORS],
    )
    code, year = F.col(f"t__{CODE}"), F.col(f"t__{YEAR}")
    reason = F.when(code.isNull(), "null_code").when(~F.coalesce(year.isin(list(rounds)), F.lit(False)), "bad_year")
    kept = [c for c in typed.columns if not c.startswith("t__")]
    return typed.select(*kept, *[F.col(f"t__{c}").alias(c) for c in PANEL_COLUMNS], reason.alias("reject_reason"))


def type_sheet(raw: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Typed lines of delivered files, one per distinct ``(source_file, line_no)``; see :func:`type_lines`."""
    return type_lines(raw.dropDuplicates(["source_file", "line_no"]), ["source_file", "line_no", *keep])


def filled_cells() -> Column:
    """Names of the panel columns whose cell isn't empty as delivered."""
    return F.array_compact(F.array(*[F.when(trimmed(c) != "", F.lit(c)) for c in PANEL_COLUMNS]))


def accepted_lines(typed: DataFrame) -> DataFrame:
    """Accepted typed lines: source_file, line_no and the 26 panel columns."""
    return typed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Rejected typed lines with their reason."""
    return typed.where(F.col("reject_reason").isNotNull())


def null_cell_counts(typed: DataFrame, filled: str = "filled") -> DataFrame:
    """Per column: cells that were non-empty as delivered but NULL after typing.

    ``typed`` carries :func:`filled_cells` of each line in the column ``filled``.
    """
    wide = typed.agg(*[F.count_if(F.array_contains(filled, c) & F.col(c).isNull()).alias(c) for c in PANEL_COLUMNS])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulled_cells")) for c in PANEL_COLUMNS])))


def sheet_cell_kinds(raw: DataFrame, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
    """Per column: cells, and how many are empty, suppressed, numeric or other (as delivered)."""
    aggs = []
    for c in columns:
        t = trimmed(c)
        empty = F.col(c).isNull() | (t == "")
        aggs += [
            F.count_if(empty).alias(f"e__{c}"),
            F.count_if(~empty & (t == SUPPRESSED)).alias(f"s__{c}"),
            F.count_if(~empty & t.rlike(PLAIN_NUMBER)).alias(f"n__{c}"),
        ]
    wide = raw.agg(F.count(F.lit(1)).alias("cells"), *aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("cells").alias("cells"),
            F.col(f"e__{c}").alias("empty"),
            F.col(f"s__{c}").alias("suppressed"),
            F.col(f"n__{c}").alias("numeric"),
            (F.col("cells") - F.col(f"e__{c}") - F.col(f"s__{c}") - F.col(f"n__{c}")).alias("other"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))
