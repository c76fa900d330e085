"""Line deduplication by winnowing: later repeats of runs of lines are deleted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import mixed, pieces, with_helper_columns
from panelkit.llm.repeated_windows import covered, repeated_ranges, with_ranges


def _worded(lines: list[bytes]) -> list[int]:
    """Indices of the lines that hold a word."""
    return [i for i, x in enumerate(lines) if x and not x.isspace()]


def _windows(lines: list[bytes], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and ends of the shortest runs of ``least_words`` words that start or that end at each line.

    Together they cover every longer run: its last lines may be too short for a
    run of their own from there, but not for one that ends there.  In order of
    start and end, neighbours touch or overlap.
    """
    words = np.cumsum([0] + [len(x.split()) for x in lines])
    least = np.searchsorted(words, words + least_words)  # the end of the shortest run from each line
    start = np.flatnonzero(least <= len(lines))
    # A run stays the shortest to its end until the next line starts one that ends there too.
    count = np.maximum(np.minimum(least[start + 1] - 1, len(lines)) - least[start], 0) + 1
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(start, count), np.repeat(least[start], count) + step


def line_windows(least_words: int):
    """A function from texts to the runs of ``_windows``, keyed by the smallest line hash."""

    def windows(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
        for i, text in enumerate(texts):
            lines = text.split(b"\n")
            lines = [lines[k] for k in _worded(lines)]
            start, end = _windows(lines, least_words)
            if not len(start):
                continue
            hashes = mixed(np.frombuffer(b"".join([xxhash.xxh64_digest(x.strip()) for x in lines]), ">u8").astype(np.uint64))
            key, digest = hashes[start].copy(), np.zeros(len(start), np.uint64)
            for step in range(int((end - start).max())):  # least_words steps at most, as every line has a word
                at = np.flatnonzero(start + step < end)
                line = hashes[start[at] + step]
                key[at] = np.minimum(key[at], line)
                digest[at] = mixed(digest[at] + line)
            for x, y in zip(out, (np.full(len(start), i), np.arange(len(start)), key, digest)):
                x.append(y)
        return tuple(np.concatenate(x) for x in out)

    return windows


def _dropped(lines: list[bytes], ranges: list[dict], least_words: int) -> np.ndarray:
    """Which lines go; lines without words go with the worded line before them, or after them at the start."""
    worded = _worded(lines)
    start, end = _windows([lines[k] for k in worded], least_words)
    # Rows that repeat an id with another text may have fewer windows.
    runs = [{"first": start[r["first"]], "last": end[min(r["last"], len(end) - 1)] - 1} for r in ranges if r["first"] < len(start)]
    gone = covered(len(worded), runs, 1)
    follows = np.maximum(np.searchsorted(worded, np.arange(len(lines)), side="right") - 1, 0)
    return gone[follows] if len(worded) else np.zeros(len(lines), bool)


@with_helper_columns("_of", "_ranges")
def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 8) -> DataFrame:
    """``documents`` without the lines of runs that the corpus has earlier, plus ``n_lines`` and ``lines_removed``.

    A run is one or more whole lines with at least ``least_words`` words
    together.  It is deleted if the same lines also stand earlier: in a
    document with a smaller id, or earlier in the same one.  Shorter repeats
    stay.  Lines are compared without white space at their ends, and lines without
    words are passed over; they go with the line before them.

    Compared are the shortest runs of ``least_words`` words from each line on
    and up to each line, which together cover every longer one.  The smallest
    line hash of a run is its fingerprint, so any two equal runs share one.
    Positions join on the fingerprint; the runs around it are compared, and
    those that match extend each other in both directions to the whole
    repeated stretch.

    Null texts stay null and empty ones empty; both count as no repeat.  A
    document may end up with an empty text; its row stays.  Rows with a null id
    stay as they are.  Rows that repeat an id count as one document.  Other
    columns are unchanged.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    joined = with_ranges(documents.withColumn(text_column, F.col(text_column).cast("binary")), id_column, repeated_ranges(texts, line_windows(least_words)))
    schema = documents.withColumns({"n_lines": F.lit(0), "lines_removed": F.lit(0)}).schema
    names = schema.names

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_column):
            kept, total, gone = [], [], []
            for text, ranges in zip(batch.column(text_column), batch.column("_ranges")):
                text, ranges = text.as_py(), ranges.as_py()
                lines = text.split(b"\n") if text else []
                drop = _dropped(lines, ranges, least_words) if ranges and lines else np.zeros(len(lines), bool)
                kept.append(b"\n".join(x for x, out in zip(lines, drop.tolist()) if not out) if drop.any() else text)
                total.append(len(lines))
                gone.append(int(drop.sum()))
            new = {text_column: pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": pa.array(total, pa.int32()), "lines_removed": pa.array(gone, pa.int32())}
            yield pa.RecordBatch.from_arrays([new[k] if k in new else batch.column(k) for k in names], names)

    return joined.mapInArrow(cut, schema)
