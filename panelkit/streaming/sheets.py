"""Streaming ingest of delivered survey text files.

Lines are typed and accepted or rejected by the same rules as the batch
ingest (:func:`panelkit.sources.sheet.type_sheet`).  A streaming
deduplication on ``(source_file, line_no)`` makes a file delivered again add
nothing.  Accepted lines are appended to a table partitioned by round and
rejected lines to a quarantine, both through Spark's file sink, whose commit
log makes each micro-batch visible exactly once even after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.schema import PANEL_COLUMNS, YEAR
from panelkit.sources.sheet import accepted_lines, rejected_lines, type_sheet
from panelkit.plans.jobs import LINE_COLUMNS, LINE_SCHEMA


def start_sheet_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the accepted-lines and quarantine streams; with ``available_now`` run them to the end."""
    typed = type_sheet(lines)
    accepted = (
        accepted_lines(typed)
        .writeStream.format("parquet")
        .partitionBy(YEAR)
        .option("checkpointLocation", f"{out_dir}/checkpoint_lines")
        .option("path", f"{out_dir}/lines")
    )
    rejected = (
        rejected_lines(typed)
        .select("source_file", "line_no", "reject_reason", *PANEL_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint_quarantine")
        .option("path", f"{out_dir}/quarantine")
    )
    queries = []
    for w in (accepted, rejected):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        q = w.start()
        if available_now:
            q.awaitTermination()
        queries.append(q)
    return queries


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted typed lines committed so far."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out_dir}/lines").select(*LINE_COLUMNS)
