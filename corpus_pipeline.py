"""Preparing a document corpus for training: five stages, each written as Parquet and read by the next.

    run(spark, tables_folder)

Toxic documents go, repeated lines are deleted, one document of each
near-duplicate group stays, sources are mixed to target weights, and texts
become tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.bpe import encoded
from panelkit.llm.line_dedup import without_repeated_lines
from panelkit.llm.queries import VOCABULARY, table
from panelkit.llm.simhash_dedup import without_near_copies
from panelkit.llm.source_mixing import mixed_sources
from panelkit.llm.toxicity import fit_toxicity, without_toxic
from panelkit.session import shared_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, doesn't reject."""
    return without_toxic(docs, fit_toxicity(docs, table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that stand earlier in the corpus."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Small sources are repeated, up to 1.5 times, so that large ones weigh less; rows are in the mixture's order."""
    return mixed_sources(docs).repartitionByRange("epoch", "block").sortWithinPartitions("epoch", "block").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; every call writes a new folder below the shared one."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
