"""Finding windows of a token sequence that also start earlier in the corpus.

Callers turn each document into digests of overlapping windows and group
consecutive windows that share a key (equal windows must have equal keys).
Such a run travels as one packed string to its key's bucket, where sorting
brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import binary_bytes, materialised, packed_binary, pieces

#: Bytes of a window's digest; the bucket's 64-bit key tells windows apart as well.
WIDTH = 8
RUNS = "bucket long, doc_id long, start int, windows int, digests binary"
#: Runs that a task compares at once.
COMPARED = 1 << 18


def _later(digest: np.ndarray, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows equal one that comes before: a smaller document id, or an earlier start in the same document.

    Windows with equal keys must come ordered by document id and start; a stable sort keeps that order.
    """
    order = np.argsort(digest, kind="stable")
    digest, key, doc, start = digest[order], key[order], doc[order], start[order]
    new = np.r_[True, (digest[1:] != digest[:-1]) | (key[1:] != key[:-1])][: len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.zeros(len(order), bool)
    out[order] = (doc != doc[first]) | (start != start[first])
    return out


def _runs(keep: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First indices and lengths of the runs of kept neighbours over which every array of ``same`` is constant."""
    at = np.flatnonzero(keep)
    if not len(at):
        return at, at
    cut = np.r_[True, np.diff(at) != 1]
    for x in same:
        cut[1:] |= x[at[1:]] != x[at[:-1]]
    first = np.flatnonzero(cut)
    return at[first], np.diff(np.r_[first, len(at)])


def repeated_ranges(documents: DataFrame, windows: Callable[[list[bytes]], tuple[np.ndarray, ...]]) -> DataFrame:
    """``(doc_id, first, last)``: consecutive windows, by start, that also start earlier in the corpus.

    ``documents`` has ``doc_id long, text binary``.  ``windows(texts)`` returns
    one entry per window, in order: the text's index, the start, a 64-bit key
    and a 64-bit digest.

    Map tasks first settle the repeats inside a few megabytes of text, so a
    passage that fills a large part of the corpus reaches its bucket once per
    such piece and not once per document.  A bucket of more than ``COMPARED``
    runs is compared in parts; the windows that are new in their part go on to
    a second comparison, dealt out by digest.
    """
    rows_at_once = COMPARED

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            ids = np.asarray(batch.column("doc_id"))
            text, start, key, digest = windows([t.as_py() for t in batch.column("text")])
            if not len(text):
                continue
            doc = ids[text]
            known = _later(digest, key, doc, start)
            at, size = _runs(~known, text, key)
            again, length = _runs(known, text)
            chosen = digest.astype(">u8").view(np.uint8).reshape(-1, WIDTH)[~known]
            where = np.r_[at, again]
            yield pa.RecordBatch.from_arrays(
                [
                    # What is settled goes to any bucket.
                    pa.array(np.r_[key[at], again.astype(np.uint64)].view(np.int64)),
                    pa.array(doc[where]),
                    pa.array(start[where].astype(np.int32)),
                    pa.array(np.r_[size, length].astype(np.int32)),
                    packed_binary(chosen, np.r_[size, np.zeros(len(again), np.int64)], WIDTH),
                ],
                ["bucket", "doc_id", "start", "windows", "digests"],
            )

    def settled(batch: pa.Table, parted: int | None) -> pa.RecordBatch:
        """Ranges of repeated windows, and with a digest the new windows of the bucket that is compared in parts."""
        batch = batch.combine_chunks()
        bucket, doc, start, size = (np.asarray(batch.column(k)) for k in ("bucket", "doc_id", "start", "windows"))
        column = batch.column("digests")
        data, length = binary_bytes(column.chunk(0) if column.num_chunks else pa.array([], pa.binary()))
        count = length // WIDTH
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        digest = data.view(">u8").astype(np.int64)
        place = start[row].astype(np.int64) + step
        known = _later(digest, bucket[row], doc[row], place)
        at, length = _runs(known, row)
        old = count == 0
        new = np.flatnonzero(~known & (bucket[row] == parted)) if parted is not None else at[:0]
        first = np.r_[place[at], start[old], place[new]]
        last = first + np.r_[length, size[old], np.ones(len(new), np.int64)] - 1
        done = np.arange(len(first)) < len(first) - len(new)
        key = np.r_[np.zeros(len(first) - len(new), np.int64), bucket[row[new]]]
        mark = np.r_[np.zeros(len(first) - len(new), np.int64), digest[new]]
        ids = np.r_[doc[row[at]], doc[old], doc[row[new]]]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first), pa.array(last), pa.array(key, mask=done), pa.array(mark, mask=done)], ["doc_id", "first", "last", "bucket", "digest"])

    def sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        parted = None
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows_at_once:
                table = pa.Table.from_batches(held)
                bucket = np.asarray(table.column("bucket"))
                end = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if not end:  # and if it fills the whole table, it is compared in parts
                    parted, end = int(bucket[-1]), len(bucket)
                yield settled(table.slice(0, end), parted)
                held = table.slice(end).to_batches()
        if sum(b.num_rows for b in held):
            yield settled(pa.Table.from_batches(held), parted)

    runs = documents.filter("doc_id is not null and text is not null").mapInArrow(cut, RUNS)
    sorted_runs = runs.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start")
    found = materialised(sorted_runs.mapInArrow(sort_out, "doc_id long, first long, last long, bucket long, digest long"))
    place = F.struct("doc_id", "first")
    new = found.filter("digest is not null")
    earliest = new.groupBy(F.col("bucket").alias("_bucket"), F.col("digest").alias("_digest")).agg(F.min(place).alias("_earliest"))
    again = new.join(earliest, (F.col("bucket") == F.col("_bucket")) & (F.col("digest") == F.col("_digest"))).filter(place != F.col("_earliest"))
    return found.filter("digest is null").unionByName(again.select(*found.columns)).select("doc_id", "first", "last")


def with_ranges(documents: DataFrame, id_column: str, ranges: DataFrame) -> DataFrame:
    """``documents`` with a column ``_ranges`` of their ``(first, last)`` ranges, null where there are none."""
    grouped = ranges.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("first", "last")).alias("_ranges"))
    return documents.join(grouped, documents[id_column] == grouped["_of"], "left").drop("_of")


def covered(size: int, ranges: list[dict] | None, reach: int) -> np.ndarray:
    """Which of ``size`` tokens lie in a range of windows; a window at ``i`` ends before ``i + reach``."""
    change = np.zeros(size + 1, np.int64)
    for r in ranges or ():
        first, last = min(r["first"], size), min(r["last"], size - 1)
        change[first] += 1
        change[min(size, last + reach)] -= 1
    return np.cumsum(change[:size]) > 0
