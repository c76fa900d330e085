"""Reports over survey results delivered as text files: typing, profiling, conflicts, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import normalized_name
from panelkit.operators.names import probable_spellings
from panelkit.plans.health import BASE, CURRENT, panel
from panelkit.schema import CODE, DIMENSIONS, DISTRICT, INDICATORS, PANEL_COLUMNS, STATE, YEAR
from panelkit.session import checkpointed
from panelkit.sources.sheet import accepted_lines, is_header, sheet_cell_kinds, type_sheet
from panelkit.sources.tables import read_sheet


def typed_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered line, typed, with ``reject_reason`` (NULL when accepted)."""
    return type_sheet(read_sheet(spark, data_dir))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of the delivered files in the typed panel schema (lazy; see ``jobs.publish_sheet_ingest``)."""
    return accepted_lines(typed_sheet(spark, data_dir))


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _number_sql(c: str) -> str:
    t = _trim_sql(c)
    parts = f"regexp_extract({t}, '^(-?)([0-9]+)(\\.([0-9]+))?$', ['s', 'i', 'p', 'f'])"
    frac = f"rpad(coalesce({parts}.f, ''), 3, '0')"
    units = (
        f"(TRY_CAST({parts}.i AS HUGEINT) * 100 + CAST(substr({frac}, 1, 2) AS INTEGER) "
        f"+ CASE WHEN substr({frac}, 3, 1) >= '5' THEN 1 ELSE 0 END)"
    )
    signed = f"(CASE WHEN {parts}.s = '-' THEN -1 ELSE 1 END) * {units}"
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) END"
    )


def _typed_sql() -> str:
    header = " AND ".join(f"coalesce({_trim_sql(c)} = '{c}', FALSE)" for c in PANEL_COLUMNS)
    texts = ", ".join(f"NULLIF({_trim_sql(c)}, '') AS {c}" for c in DIMENSIONS if c != CODE)
    code = f"CASE WHEN regexp_full_match({_trim_sql(CODE)}, '[0-9]+') THEN TRY_CAST({_trim_sql(CODE)} AS BIGINT) END AS {CODE}"
    nums = ", ".join(f"{_number_sql(c)} AS {c}" for c in INDICATORS)
    return f"""
(SELECT source_file, line_no, year, state_name, district_name, district_code, {", ".join(INDICATORS)} FROM (
   SELECT source_file, line_no, {texts}, {code}, {nums}
   FROM (SELECT * FROM raw_sheet QUALIFY ROW_NUMBER() OVER (PARTITION BY source_file, line_no) = 1)
   WHERE NOT ({header})))
"""


_TYPED_SHEET_SQL = _typed_sql()

CSV_INGEST_SQL = f"""
SELECT * FROM {_TYPED_SHEET_SQL} WHERE district_code IS NOT NULL AND year IN ('{BASE}', '{CURRENT}')
"""


def sheet_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: delivered cells that are empty, suppressed, numeric or something else."""
    return sheet_cell_kinds(read_sheet(spark, data_dir))


def _cell_profile_sql() -> str:
    parts = []
    for c in PANEL_COLUMNS:
        t = _trim_sql(c)
        empty = f"({c} IS NULL OR {t} = '')"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) AS cells, COUNT(*) FILTER (WHERE {empty}) AS empty, "
            f"COUNT(*) FILTER (WHERE NOT {empty} AND {t} = '*') AS suppressed, "
            f"COUNT(*) FILTER (WHERE NOT {empty} AND regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?')) AS numeric, "
            f"COUNT(*) FILTER (WHERE NOT {empty} AND {t} <> '*' AND NOT regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?')) AS other "
            f"FROM raw_sheet"
        )
    return "\nUNION ALL\n".join(parts)


SHEET_CELL_PROFILE_SQL = _cell_profile_sql()


def conflicting_keys(accepted: DataFrame) -> DataFrame:
    """Keys on two or more accepted lines: lines, distinct versions, files, and whether they conflict."""
    per = accepted.groupBy(CODE, YEAR).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*PANEL_COLUMNS)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
    )
    return per.where(F.col("lines") >= 2).select(CODE, YEAR, "lines", "versions", "files", (F.col("versions") > 1).alias("conflict"))


def sheet_conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-round keys the delivered files give more than once, and whether the contents differ."""
    return conflicting_keys(csv_ingest(spark, data_dir))


SHEET_CONFLICTING_KEYS_SQL = f"""
WITH a AS ({CSV_INGEST_SQL}),
v AS (SELECT district_code, year, COUNT(*) AS n FROM (SELECT DISTINCT {", ".join(PANEL_COLUMNS)} FROM a) GROUP BY district_code, year)
SELECT a.district_code, a.year, COUNT(*) AS lines, ANY_VALUE(v.n) AS versions, COUNT(DISTINCT a.source_file) AS files,
       ANY_VALUE(v.n) > 1 AS conflict
FROM a JOIN v ON a.district_code = v.district_code AND a.year = v.year
GROUP BY a.district_code, a.year HAVING COUNT(*) >= 2
"""


def sheet_winners(accepted: DataFrame) -> DataFrame:
    """Per (district, round) key, the accepted line with the greatest (source_file, line_no)."""
    others = [c for c in PANEL_COLUMNS if c not in (CODE, YEAR)]
    per = accepted.groupBy(CODE, YEAR).agg(F.max(F.struct("source_file", "line_no", *others)).alias("w"))
    return per.select(*[F.col(f"w.{c}").alias(c) if c in others else F.col(c) for c in PANEL_COLUMNS])


def upsert_sheet(panel_df: DataFrame, accepted: DataFrame) -> DataFrame:
    """The panel with each key delivered in the files replaced by (or extended with) the winning line.

    Panel rows whose key has no winning line stay, repeats kept; NULL codes
    and other round labels never match a line and stay too.
    """
    return with_delivered(panel_df, sheet_winners(accepted))


def with_delivered(panel_df: DataFrame, winners: DataFrame) -> DataFrame:
    """The panel with the rows of ``winners``' keys replaced by these, one for each key."""
    keys = winners.select(F.col(CODE).alias("__code"), F.col(YEAR).alias("__year"))
    on = (F.col(CODE) == F.col("__code")) & (F.col(YEAR) == F.col("__year"))
    kept = panel_df.join(keys, on, "left_anti")
    return kept.select(*PANEL_COLUMNS).unionByName(winners)


def sheet_upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered files upserted into the survey panel by district and round."""
    return upsert_sheet(panel(spark, data_dir), csv_ingest(spark, data_dir))


SHEET_UPSERT_PANEL_SQL = f"""
WITH a AS ({CSV_INGEST_SQL}),
w AS (SELECT * EXCLUDE (source_file, line_no, rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY district_code, year ORDER BY source_file DESC, line_no DESC) AS rn FROM a)
      WHERE rn = 1)
SELECT p.* FROM district_panel p WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.district_code = p.district_code AND w.year = p.year)
UNION ALL
SELECT {", ".join(PANEL_COLUMNS)} FROM w
"""


def recovered_codes(raw: DataFrame, panel_df: DataFrame) -> DataFrame:
    """The district of each line whose code alone is unusable, found by state and district name.

    Names compare in normal form.  Digits in the code cell, as in ``D1234``,
    must equal the candidate's code.  The panel is reduced to one row per pair
    of names before the join, so common names multiply nothing.
    """
    names = [normalized_name(F.col(STATE)).alias("state"), normalized_name(F.col(DISTRICT)).alias("district")]
    digits = F.regexp_replace(CODE, "[^0-9]", "").alias("digits")
    lines = type_sheet(raw, [digits]).where(F.col(CODE).isNull() & F.col(YEAR).isin(BASE, CURRENT))
    lines = lines.select("source_file", "line_no", YEAR, STATE, DISTRICT, "digits", *names)
    districts = panel_df.where(F.col(CODE).isNotNull()).select(STATE, DISTRICT, CODE).distinct()
    known = districts.select(*names, F.col(CODE).alias("code")).where((F.col("state") != "") & (F.col("district") != "")).distinct()
    by_name = known.groupBy("state", "district").agg(F.count("code").alias("namesakes"), F.min("code").alias("first_code"))
    numbered = lines.withColumn("code", F.col("digits").try_cast("bigint"))
    found = numbered.join(by_name, ["state", "district"], "left").join(known.withColumn("same", F.lit(1)), ["state", "district", "code"], "left")
    has_digits = F.coalesce(F.col("digits") != "", F.lit(False))
    candidates = F.coalesce(F.when(has_digits, F.col("same")).otherwise(F.col("namesakes")), F.lit(0)).cast("long")
    return found.withColumn("candidates", candidates).select(
        "source_file",
        "line_no",
        YEAR,
        STATE,
        DISTRICT,
        "candidates",
        F.when(F.col("candidates") == 1, F.when(has_digits, F.col("code")).otherwise(F.col("first_code"))).alias(CODE),
        F.when(F.col("candidates") == 1, "matched").when(F.col("candidates") > 1, "ambiguous").otherwise("unmatched").alias("status"),
    )


def sheet_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of delivered lines that were rejected for their code alone."""
    return recovered_codes(read_sheet(spark, data_dir), panel(spark, data_dir))


def name_links(raw: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Panel districts whose names delivered ones probably misspell; see :func:`probable_spellings`.

    Names compare in normal form.  The normal forms are found on distinct
    spellings, and lines are counted before that.
    """
    names = [normalized_name(F.col(STATE)).alias(STATE), normalized_name(F.col(DISTRICT)).alias("name")]
    named = (F.col(STATE) != "") & (F.col("name") != "")
    lines = raw.where(~is_header()).select("source_file", "line_no", STATE, DISTRICT).dropDuplicates(["source_file", "line_no"])
    lines = lines.groupBy(STATE, DISTRICT).agg(F.count(F.lit(1)).alias("lines"))
    delivered = lines.select(*names, "lines").where(named).groupBy(STATE, "name").agg(F.sum("lines").alias("lines"))
    districts = panel_df.select(STATE, DISTRICT, CODE).distinct().select(*names, CODE).where(named).groupBy(STATE, "name")
    only_code = F.when(F.min(CODE) == F.max(CODE), F.min(CODE))
    known = checkpointed(districts.agg(only_code.alias(CODE)))
    unknown = delivered.join(known.select(STATE, "name"), [STATE, "name"], "left_anti")
    links = probable_spellings(unknown, known, STATE, "name", "panel_name")
    return links.select(STATE, F.col("name").alias("delivered_name"), "panel_name", "edits", "lines", CODE)


def district_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered district names the panel lacks, with the panel's names they probably misspell."""
    return name_links(read_sheet(spark, data_dir), panel(spark, data_dir))
