"""Small made-up corpora for the tests: invented words, no real text."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bucket long, component_id string, vector string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Texts at the edges: none, empty, blanks of several kinds, one word, repeats, characters beyond ASCII, very long."""
    return [None, "", " \t\n\v\f\r ", "one", "One", "two words", "same " * 60, "a\x1cb\x85c d e", "Ünï cödé ÇA \U0001f600 z", " ".join(words(99, 30_000))]


def documents(spark: SparkSession, texts: list[str | None], repeat: bool = False) -> DataFrame:
    """Documents with these texts; some columns are named like ones that operators make themselves."""
    rows = [(i, t, "xx" if i % 3 else None, None if i % 5 == 0 else f"s{i % 2}", None if t is None else len(t), i, "c", "v") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] * repeat, COLUMNS)
