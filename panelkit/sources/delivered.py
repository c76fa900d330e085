"""Reader for folders of delivered CSV files whose columns come in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.schema import PANEL_COLUMNS


def read_delivered(spark: SparkSession, folder: str, widest: int = 100) -> DataFrame:
    """Lines of comma-separated files with a header each: ``source_file`` and the panel columns, all text.

    Cells belong to columns by the header's names.  Further columns are
    ignored and missing ones NULL; header lines are left out.  Quoted cells may
    hold commas, quotes (doubled) and line breaks.  ``source_file`` is the file's name, or the
    value of a ``source_file=...`` folder around it.  A line with more than ``widest`` cells is an error.
    """
    cells = [f"c{i}" for i in range(widest + 1)]
    schema = ", ".join(f"{c} string" for c in [*cells, "source_file"])
    # A file is read by one task, in order, as quoted cells may span lines.
    read = spark.read.schema(schema).csv(folder, multiLine=True, escape='"')
    too_wide = F.raise_error(F.concat(F.lit(f"more than {widest} cells in a line of "), F.col("_metadata.file_path"))).cast("string")
    lines = read.select(
        F.coalesce("source_file", F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_path").alias("path"),
        F.when(F.col(cells[-1]).isNotNull(), F.array(too_wide)).otherwise(F.array(*cells[:-1])).alias("cells"),
        F.monotonically_increasing_id().alias("place"),
    )
    headers = lines.groupBy("path").agg(F.min_by("cells", "place").alias("header"))
    names = F.transform("header", lambda c: F.lower(F.trim(F.regexp_replace(c, r"^\x{FEFF}", ""))))
    joined = lines.join(headers.select("path", "header", names.alias("names")), "path").where(~F.col("cells").eqNullSafe(F.col("header")))
    return joined.select("source_file", *[F.get("cells", F.array_position("names", c).cast("int") - 1).alias(c) for c in PANEL_COLUMNS])
