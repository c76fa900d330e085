"""What a planned mixture of document sources would read, to review it before a training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import join_null_safe
from panelkit.session import checkpointed
from panelkit.sources.tables import read_table

# Longest runs of characters that aren't Unicode white space.
TOKEN = r"[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def mixture_report(documents: DataFrame, plan: DataFrame, size: int | None = None) -> DataFrame:
    """Per source: documents, tokens, weight in the plan, and how often a run of ``size`` tokens reads it.

    By default the run has as many tokens as all documents.  A source without
    tokens has no repeats; one without a plan has weight 0.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long")
    held = checkpointed(documents.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum(tokens).alias("tokens")))
    run = float(size if size is not None else held.agg(F.sum("tokens")).first()[0] or 0)
    planned = float(plan.agg(F.sum("weight")).first()[0] or 0)
    rows = join_null_safe(held, plan.select("source", F.col("weight").cast("double").alias("planned")), ["source"], "full")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "tokens")]
    weight = F.coalesce(F.try_divide("planned", F.lit(planned)), F.lit(0.0)).alias("weight")
    return rows.select("source", *counts, weight).withColumn("repeats", F.try_divide(F.col("weight") * run, "tokens"))


def document_mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, weight and repeats of every source of the training mixture."""
    return mixture_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "mixture_plan"))


DOCUMENT_MIXTURE_REPORT_SQL = f"""
WITH d AS (SELECT source, COUNT(*) AS documents, CAST(SUM(COALESCE(len(regexp_extract_all(text, '{TOKEN}')), 0)) AS BIGINT) AS tokens
           FROM documents GROUP BY source),
j AS (SELECT COALESCE(d.source, p.source) AS source, COALESCE(documents, 0) AS documents, COALESCE(tokens, 0) AS tokens,
             COALESCE(CAST(weight AS DOUBLE) / (SELECT CAST(SUM(weight) AS DOUBLE) FROM mixture_plan), 0) AS weight
      FROM d FULL JOIN mixture_plan p ON d.source = p.source)
SELECT *, CASE WHEN tokens > 0 THEN weight * (SELECT SUM(tokens) FROM d) / tokens END AS repeats FROM j
"""
