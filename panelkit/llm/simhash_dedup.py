"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import local_roots, materialised, pieces
from panelkit.llm.components import components

#: Children of an index node.
FAN = 8
#: Fingerprints that one index holds at most, on average.
INDEXED = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.
    Words are split at ASCII white space and A-Z count as a-z.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 19):
        votes += np.unpackbits(hashes[start : start + (1 << 19)]).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes) // 8).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


class GrayIndex:
    """Fingerprints of many buckets in Gray order, under nodes that hold the bits their members share.

    In Gray order consecutive fingerprints differ in few bits, so ``FAN``
    neighbours agree on most of them.  A node keeps those bits as a mask and a
    value.  Two nodes whose shared bits already differ in more than
    ``most_bits`` places cannot hold a link, and both groups are dropped at
    once.
    """

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):  # the position of a value in the reflected Gray sequence
            rank ^= rank >> np.uint64(shift)
        self.order = np.lexsort((rank, buckets))
        prints, buckets = prints[self.order], buckets[self.order]
        full = np.full(len(prints), ~np.uint64(0))
        self.levels = [(full, prints, np.arange(len(prints)), np.arange(1, len(prints) + 1))]
        while True:
            new = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            size = np.diff(np.r_[new, len(buckets)])
            if size.max() == 1:
                break
            inside = np.arange(len(buckets)) - np.repeat(new, size)
            first = np.flatnonzero(inside % FAN == 0)
            mask, value = self.levels[-1][:2]
            ones, zeros = np.bitwise_and.reduceat(value & mask, first), np.bitwise_and.reduceat(~value & mask, first)
            self.levels.append((ones | zeros, ones, first, np.r_[first[1:], len(buckets)]))
            buckets = buckets[first]

    def links(self, most_bits: int, at_once: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that join the same rows as all pairs within ``most_bits`` bits do, as positions in the input.

        A group whose members can differ in ``most_bits`` bits at most is
        linked to its first member as a whole instead of pair by pair.
        """
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        work = [(top, roots[i : i + at_once], roots[i : i + at_once]) for i in range(0, len(roots), at_once)]
        while work:
            level, a, b = work.pop()
            mask, value, first, end = self.levels[level]
            shared = mask[a] & mask[b]
            apart = np.bitwise_count((value[a] ^ value[b]) & shared)
            near = apart <= most_bits
            a, b, sure = a[near], b[near], (apart + np.bitwise_count(~shared))[near] <= most_bits
            if sure.any():
                yield self._whole(level, a[sure], b[sure])
            if level == 0:
                continue
            a, b = a[~sure], b[~sure]
            wide, high = end[a] - first[a], end[b] - first[b]
            cells = wide * high
            for some in np.array_split(np.arange(len(a)), max(1, int(cells.sum()) // at_once)):
                pair = np.repeat(some, cells[some])
                cell = np.arange(len(pair)) - np.repeat(np.cumsum(cells[some]) - cells[some], cells[some])
                left, right = first[a[pair]] + cell // high[pair], first[b[pair]] + cell % high[pair]
                once = (a[pair] != b[pair]) | (left < right) | ((left == right) & (level > 1))
                if once.any():
                    work.append((level - 1, left[once], right[once]))

    def _whole(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.arange(len(self.levels[level][0]) + 1)
        for k in range(level, 0, -1):  # the rows below each node: starts of consecutive nodes
            ends = np.r_[self.levels[k][2], len(self.levels[k - 1][0])][ends]
        same = a == b
        rows = np.repeat(ends[a[same]], (ends[a[same] + 1] - ends[a[same]]))
        inner = rows + np.arange(len(rows)) - np.repeat(np.cumsum(ends[a[same] + 1] - ends[a[same]]) - (ends[a[same] + 1] - ends[a[same]]), ends[a[same] + 1] - ends[a[same]])
        return self.order[np.r_[rows, ends[a[~same]]]], self.order[np.r_[inner, ends[b[~same]]]]


def _split(buckets: DataFrame, most_rows: int) -> DataFrame:
    """``buckets`` with those of more than ``most_rows`` rows cut into cells in which any two of their rows still meet.

    The rows of a large bucket are dealt into parts, and every two parts share
    a cell.  There is one large bucket for every ``most_rows`` rows at most, so
    their list is short enough for every task.
    """
    large = buckets.groupBy("bucket").count().filter(F.col("count") > most_rows)
    large = F.broadcast(large.select(F.col("bucket").alias("_of"), F.ceil(F.col("count") * 2 / most_rows).alias("_parts")))
    own = F.pmod(F.xxhash64("first_id"), F.col("_parts"))
    other = F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).alias("_other")
    cells = buckets.join(large, buckets["bucket"] == large["_of"], "left").select("fingerprint", "first_id", "bucket", own.alias("_own"), other)
    # Cells that happen to share a hash are searched together, which adds no wrong link.
    cell = F.when(F.col("_own").isNull(), F.xxhash64("bucket")).otherwise(F.xxhash64("bucket", F.least("_own", "_other"), F.greatest("_own", "_other")))
    return cells.select("fingerprint", "first_id", cell.alias("bucket"))


def _bucket_links(most_bits: int, rows_at_once: int):
    """A task function: links of the fingerprints in each bucket, as ``(node, near)`` ids."""

    def linked(bucket: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(ids))
        for a, b in GrayIndex(bucket, prints.view(np.uint64)).links(most_bits):
            root = local_roots(len(ids), np.r_[a, np.arange(len(ids))], np.r_[b, root])
        far = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], ["node", "near"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([np.asarray(batch.column(k)) for k in ("bucket", "fingerprint", "first_id")])
            if sum(len(x[0]) for x in held) >= rows_at_once:
                bucket, prints, ids = (np.concatenate(x) for x in zip(*held))
                cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if cut:
                    yield linked(bucket[:cut], prints[:cut], ids[:cut])
                held = [[bucket[cut:], prints[cut:], ids[cut:]]]
        if held and sum(len(x[0]) for x in held):
            yield linked(*(np.concatenate(x) for x in zip(*held)))

    return run


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Fingerprints link if they differ in ``most_bits`` bits or fewer;
    ``component_id`` is the smallest document id reachable over links.  Equal
    fingerprints are first reduced to one row.  Two fingerprints within
    ``most_bits`` bits agree on one of ``most_bits + 1`` bit blocks, so each is
    sent to a bucket for every block value, where a Gray-order index finds the
    links.  Buckets too large for one task are split without losing a link.

    Texts that are null or have no word get fingerprint 0 and link like any
    other.  Rows with a null id keep their fingerprint and have a null
    component unless they share it with a document that has an id.  Repeated
    rows are returned as often as they come; other columns are ignored.
    """
    prints = materialised(fingerprints(documents, id_column, text_column, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1) * (most_bits + 1) + i for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    buckets = nodes.filter("first_id is not null").select("fingerprint", "first_id", F.explode(F.array(*blocks)).alias("bucket"))
    cells = _split(buckets, INDEXED).repartition("bucket").sortWithinPartitions("bucket")
    links = cells.mapInArrow(_bucket_links(most_bits, INDEXED), "node long, near long")
    found = components(links)
    named = nodes.join(found, nodes["first_id"] == found["node"], "left").select(F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, prints["fingerprint"] == named["_print"]).select("doc_id", "fingerprint", "component_id")


def without_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps its smallest id, all columns unchanged.

    Rows that repeat an id count as one document and stay or go together; rows
    with a null id stay.
    """
    copies = simhash_groups(documents, id_column, text_column, shingle_words, most_bits).filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(copies, documents[id_column] == copies["_copy"], "left_anti")
