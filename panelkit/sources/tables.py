"""Parquet readers with declared schemas.

Each table is read with its schema declared, so no file is opened on the
driver to infer one, and only the columns a query uses reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.schema import CATALOG_SCHEMA, PANEL_SCHEMA, REVISION_SCHEMA, SHEET_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_panel(spark: SparkSession, data_dir: str, name: str = "district_panel") -> DataFrame:
    """The survey panel: one row per district and round, 4 dimensions and 22 indicators."""
    return read_table(spark, data_dir, name, PANEL_SCHEMA)


def read_revisions(spark: SparkSession, data_dir: str, name: str = "panel_revisions") -> DataFrame:
    """The correction feed: one row per delivered correction message."""
    return read_table(spark, data_dir, name, REVISION_SCHEMA)


def read_sheet(spark: SparkSession, data_dir: str, name: str = "raw_sheet") -> DataFrame:
    """Delivered text-file lines, every cell as typed text."""
    return read_table(spark, data_dir, name, SHEET_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str, name: str = "indicator_catalog") -> DataFrame:
    """Indicator metadata: column name, polarity, topic and valid range."""
    return read_table(spark, data_dir, name, CATALOG_SCHEMA)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream with a declared schema.

    A folder is streamed file by file as files land in it; a single file is
    picked out of its parent folder by name.  ``max_files_per_trigger`` bounds
    the work of one micro-batch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
