"""Language identification with string kernels: n-gram presence, Nyström landmarks, kernel ridge regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.common import for_tasks, pieces

#: Slots of the spectrum: all single bytes and byte pairs, and hashed runs of three and four bytes.
HASHED = 1 << 16
SLOTS = 256 + 65536 + 2 * HASHED


def spectrum(text: str) -> np.ndarray:
    """The slots of all byte n-grams, n from 1 to 4, that a lower-cased text holds, each once."""
    b = np.frombuffer(text.lower().encode("utf-8", "ignore"), np.uint8).astype(np.uint32)
    seen = np.zeros(SLOTS, bool)
    seen[b] = True
    if len(b) > 1:
        two = b[:-1] << 8 | b[1:]
        seen[256 + two] = True
        three = (two[:-1] << 8 | b[2:]) * np.uint32(2654435761)
        seen[256 + 65536 + (three >> 16)] = True
        four = (two[:-2] << 16 | two[2:]) * np.uint32(2246822519)
        seen[256 + 65536 + HASHED + (four >> 16)] = True
    return np.flatnonzero(seen)


def summed(weights: np.ndarray, slots: list[np.ndarray], at_once: int = 128) -> np.ndarray:
    """Product of presence vectors, given by their slots and scaled to unit length, with a weight matrix, batch by batch."""
    out = np.zeros((len(slots), weights.shape[1]), np.float32)
    for start in range(0, len(slots), at_once):
        some = slots[start : start + at_once]
        joined, sizes = np.concatenate(some), np.array([len(s) for s in some])
        held = np.zeros(len(weights), bool)
        held[joined] = True
        present = np.zeros((len(some), int(held.sum())), np.float32)  # a column for each slot that the batch holds
        present[np.repeat(np.arange(len(some)), sizes), (np.cumsum(held) - 1)[joined]] = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
        out[start : start + at_once] = present @ weights[held]
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``weights[slot, language]``: the regression's coefficients carried over from landmarks to n-grams."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and a score between 0 and 1."""
        values = summed(self.weights, [spectrum(t) for t in texts])
        best = values.argmax(1)
        return best, np.clip(values[np.arange(len(best)), best].astype(float), 0.0, 1.0)


def fit_languages(documents: DataFrame, most_documents: int = 2000, landmarks: int = 200, ridge: float = 0.001, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", most_languages: int = 1000, least_rows: int = 10) -> LanguageModel:
    """Learn languages from the rows whose text and language are known.

    The kernel of two texts is the number of n-grams that both hold, over the
    geometric mean of what each holds.  About ``most_documents`` rows, chosen
    by a hash of the id, are the sample, ``least_rows`` of each language or all
    it has if there are fewer; ``landmarks`` of them span the
    Nyström features, on which one ridge regression per language is fitted.
    Each language has the same total weight.  The kernel is linear in the
    presence vectors, so the solution becomes one weight per n-gram slot and
    language.  Without usable rows the model knows no language.  The model
    grows with the languages; more than ``most_languages`` are an error.
    """
    known = documents.filter(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages + 1).collect()
    if len(counts) > most_languages:
        raise ValueError(f"more than {most_languages} languages; raise most_languages to learn them all")
    if not counts:
        return LanguageModel([], np.zeros((SLOTS, 1)))
    # Equal numbers of every language, so that rare ones are learnt too.  About 30 rows more than
    # needed are drawn of each, which leaves none without; the first ones by their hash are kept.
    each = max(least_rows, most_documents // len(counts))
    draw = F.xxhash64(F.lit("language"), "id")
    share = F.shiftrightunsigned(draw, 33) / F.lit(float(1 << 31))
    wanted = F.element_at(F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, (1.2 * each + 30) / r["count"])))), F.col("lang"))
    drawn = known.filter(share < wanted).withColumn("_place", F.row_number().over(Window.partitionBy("lang").orderBy(draw, "text"))).filter(F.col("_place") <= each)

    def slots_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            slots = [spectrum(t).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array(slots, pa.list_(pa.int32()))], ["id", "lang", "slots"])

    rows = drawn.select(F.col("id").cast("long").alias("id"), "text", "lang").mapInArrow(slots_of, "id long, lang string, slots array<int>").toArrow()
    rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("lang", "ascending")]))
    lang, slots = rows.column("lang").to_pylist(), [np.asarray(s.values) for s in rows.column("slots").combine_chunks()]
    languages = sorted(set(lang))
    if len(languages) < len(counts):
        raise RuntimeError("a language got no rows; raise least_rows")
    # Every language has landmarks: the first rows of each, then the second ones, and so on.
    turn, seen = np.zeros(len(lang), int), Counter()
    for i in np.random.default_rng(7).permutation(len(lang)).tolist():
        turn[i], seen[lang[i]] = seen[lang[i]], seen[lang[i]] + 1
    chosen = np.argsort(turn, kind="stable")[: max(landmarks, len(languages))]
    base = np.zeros((SLOTS, len(chosen)), np.float32)  # a unit presence vector for each landmark
    for column, i in enumerate(chosen):
        base[slots[i], column] = 1 / max(1.0, len(slots[i])) ** 0.5
    kernel = summed(base, slots)
    value, vector = np.linalg.eigh(kernel[chosen] + 1e-6 * np.eye(len(chosen)))
    root = vector / np.sqrt(np.maximum(value, 1e-6))
    phi = kernel @ root
    target = np.array([[x == y for y in languages] for x in lang], float)
    weight = (target / target.sum(0)).sum(1)[:, None] * len(lang) / len(languages)
    solved = np.linalg.solve(phi.T @ (phi * weight) + ridge * len(lang) * np.eye(phi.shape[1]), phi.T @ (target * weight))
    return LanguageModel(languages, base @ (root @ solved).astype(np.float32))


def languages_of(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text, scored in batched matrix products.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if the model knows no language.  Every row is returned, repeated
    ones and null ids too; other columns are ignored.
    """
    sent = for_tasks(documents, model)  # SLOTS x languages numbers

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        for batch in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            best, score = fitted.predict([t or "" for t in texts])
            worded = [bool(fitted.languages) and t is not None and any(map(str.isalpha, t)) for t in texts]
            names = [fitted.languages[i] if w else "und" for i, w in zip(best.tolist(), worded)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(worded, score, 0.0), pa.float64())], ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
