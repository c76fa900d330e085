"""Exact substring deduplication: later repeats of long word sequences are cut from texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import mixed, pieces
from panelkit.llm.repeated_windows import covered, repeated_ranges, with_ranges

#: Words of a gram from which minimisers are chosen.
GRAM = 4


def spans_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, joined from runs of powers of two."""
    factor, parts, size = 0x9E3779B97F4A7C15, hashes, 1
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out = parts
            else:  # a shorter run, then this one
                n = len(hashes) - done - size + 1
                out = out[:n] * np.uint64(factor) + parts[done : done + n]
            done += size
        if done == length:
            return out
        parts = parts[:-size] * np.uint64(factor) + parts[size:]
        factor, size = factor * factor % (1 << 64), size * 2


def _window_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of each run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == length else np.minimum(values[: len(values) - (length - size)], values[length - size :])


def word_windows(length: int):
    """A function from texts to their word windows, keyed by minimiser."""

    def windows(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        words = [t.split() for t in texts]
        count = np.array([len(w) for w in words], np.int64)
        if count.sum() < length:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
        hashes = np.frombuffer(b"".join(xxhash.xxh64_digest(w) for some in words for w in some), ">u8").astype(np.uint64)
        text = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        whole = (start + length <= count[text])[: len(text) - length + 1]
        gram = min(GRAM, length)
        key = _window_minimum(mixed(spans_hash(hashes, gram)), length - gram + 1)
        n = len(whole)
        return text[:n][whole], start[:n][whole], key[whole], mixed(spans_hash(hashes, length))[whole]

    return windows


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: texts without the words of passages that the corpus has earlier.

    A word goes if a window of ``window_words`` consecutive words covers it
    whose word sequence also starts earlier: in a document with a smaller id,
    or earlier in the same one.  Repeats are judged on the texts as given.
    Words are split at ASCII white space and the kept ones joined by a space.

    Windows that share a minimiser (the smallest hash of their word grams)
    travel together as a packed string of window digests, and are sorted and
    compared in the minimiser's bucket.

    Null and empty texts have no words and return an empty text.  Rows with a
    null id are returned whole and are no source of repeats.  Rows that repeat
    an id count as one document.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            kept, total, gone = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("_ranges")):
                words = (text.as_py() or b"").split()
                out = covered(len(words), ranges.as_py(), window_words)
                kept.append(b" ".join(w for w, drop in zip(words, out.tolist()) if not drop) if out.any() else b" ".join(words))
                total.append(len(words))
                gone.append(int(out.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return with_ranges(texts, "doc_id", repeated_ranges(texts, word_windows(window_words))).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
