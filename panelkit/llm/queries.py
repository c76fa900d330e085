"""The corpus operators applied to a folder of tables, each as ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents.parquet``, ``labels.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``.  Where an operator returns texts, the query returns
digests of them, which are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.bpe import encoded
from panelkit.llm.curve_neighbours import nearest
from panelkit.llm.exact_topk import exact_top
from panelkit.llm.language_id import fit_languages, languages_of
from panelkit.llm.lexical_search import ranked_documents
from panelkit.llm.line_dedup import without_repeated_lines
from panelkit.llm.sharding import balanced_shards, equal_text_rows
from panelkit.llm.simhash_dedup import simhash_groups
from panelkit.llm.source_mixing import mixed_sources
from panelkit.llm.substring_dedup import without_repeated_passages
from panelkit.llm.text_likelihood import fit_text_model, text_likelihoods
from panelkit.llm.toxicity import fit_toxicity, toxic_passages
from panelkit.llm.whitening import whitened

SHARDS = 24
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """The fold of an id: CRC-32 of its decimal digits, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    kept = without_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from learning."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.filter(fold("doc_id", 5) != 0))
    scored = toxic_passages(documents, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold of four is held out from learning."""
    documents = table(spark, data_dir, "documents")
    model = fit_languages(documents.filter(fold("doc_id", 4) != 2))
    return languages_of(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document copy of the mixture: its source, epoch and block in the epoch."""
    return mixed_sources(table(spark, data_dir, "documents")).select("doc_id", "source", "epoch", "block")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20 nearest vectors of every twentieth vector."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: equal texts together, row counts at most one apart."""
    placed = balanced_shards(equal_text_rows(table(spark, data_dir, "documents")), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to."""
    coded = encoded(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them repeat earlier runs, and a digest of the text without these."""
    kept = without_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "lines_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10 best integer inner products of every hundredth vector."""
    return exact_top(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the first four principal components, each with variance 1."""
    return whitened(table(spark, data_dir, "embeddings"), 4).withColumn("deviation", F.col("deviation").cast("long"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model; one fold of ten is held out from learning."""
    documents = table(spark, data_dir, "documents")
    model = fit_text_model(documents.filter(fold("doc_id", 10) != 0))
    scored = text_likelihoods(documents, model)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
