"""Ranked search for short texts in a corpus: summed short lists join the long ones as one more list."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.common import binary_bytes, for_tasks, materialised, packed_binary, pieces

#: Makes ASCII letters lower-case and other ASCII characters, except digits, blanks between terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Documents of an index block, and how many of them are visited at a time.
BLOCK, VISITED = 1 << 15, 1 << 12
#: A list is short if it holds at most one in so many documents of the block.
SHORT = 64


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters, in UTF-8."""
    return (text or b"").translate(TERM_BYTES).split()


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids; ties go to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def hybrid_search(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, top: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` documents with the largest sums, ``top`` from earlier blocks included.

    Each list holds ascending places in ``ids`` and what the term adds there.
    Short lists are summed term by term into one list of accumulators.  It and
    the long lists are then visited document by document, in ranges of places.
    Lists that together can't lift a document to the ``k``-th best score don't
    propose any; they are looked up only for documents that the others
    proposed, and only as long as these can still get there.
    """
    few = len(ids) // SHORT
    short = [x for x in lists if len(x[0]) <= few]
    held = [x for x in lists if len(x[0]) > few]
    if short:
        places, where = np.unique(np.concatenate([p for p, _ in short]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, where, np.concatenate([a for _, a in short]))
        held.append((places, sums))
    held.sort(key=lambda x: int(x[1].max()))
    reach = np.cumsum([int(a.max()) for _, a in held]).tolist()  # the most that a list and all before it add
    least = int(top[0][-1]) if len(top[0]) == k else 1
    for start in range(0, len(ids), VISITED):
        if not reach or reach[-1] < least:
            break
        stop = min(start + VISITED, len(ids))
        sums = np.zeros(stop - start, np.int64)
        at = len(held)
        while at and reach[at - 1] >= least:  # a document that none of these hold can't get there
            at -= 1
            places, adds = held[at]
            a, b = np.searchsorted(places, (start, stop))
            sums[places[a:b] - start] += adds[a:b]
        met = np.flatnonzero(sums)
        while at and len(met):
            met = met[sums[met] + reach[at - 1] >= least]
            at -= 1
            places, adds = held[at]
            found = np.minimum(np.searchsorted(places, met + start), len(places) - 1)
            sums[met] += np.where(places[found] == met + start, adds[found], 0)
        met = met[sums[met] >= least]
        if len(met):
            top = best(np.concatenate((top[0], sums[met])), np.concatenate((top[1], ids[start:stop][met])), k)
            least = int(top[0][-1]) if len(top[0]) == k else 1
    return top


def term_lists(documents: DataFrame, wanted: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """``(id, n, term, times)`` of every document with a term: their number with repeats, and which wanted ones it holds how often, as 32-bit numbers."""
    sent = for_tasks(documents, wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = sent()
        for batch in pieces(batches, "text"):
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(held)
            counts = np.array([len(x) for x in found])
            lists = [packed_binary(np.array([v for x in found for v in part(x)], np.int32), counts, 4) for part in (dict.keys, dict.values)]
            rows = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "term", "times"])
            yield rows.filter(pa.array([n > 0 for n in sizes]))

    texts = documents.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(run, "id long, n long, term binary, times binary")


def _frequencies(lists: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(binary_bytes(batch.column("term"))[0].view(np.int32), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["term", "n"])

    out = np.zeros(size, np.int64)
    for term, n in lists.select("term").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _searched(documents: DataFrame, asked: pa.Table, k: int, kind: str, id_column: str, text_column: str) -> DataFrame:
    """The best documents of each task for each of a block of items."""
    queries: dict[object, set[bytes]] = {}
    for item, text in zip(asked.column("item_id").to_pylist(), asked.column("text").to_pylist()):
        queries.setdefault(item, set()).update(terms(text))
    wanted = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    lists = materialised(term_lists(documents, wanted, id_column, text_column))
    held, words = lists.agg(F.count("n"), F.sum("n")).first()
    weights = np.array([floor(1000 * log((2 * held + 2) / (2 * df + 1))) for df in _frequencies(lists, len(wanted)).tolist()], np.int64)
    items = pa.array(list(queries), asked.schema.field("item_id").type)
    sent = for_tasks(documents, (items, [np.array(sorted(wanted[t] for t in q), np.int64) for q in queries.values()], weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asks, weights = sent()
        nothing = np.zeros(0, np.int64)
        top = [(nothing, nothing)] * len(asks)

        def search(block: list[pa.RecordBatch]) -> None:
            part = pa.Table.from_batches(block).combine_chunks()
            ids, n = np.asarray(part.column("id")), np.asarray(part.column("n"))
            term, times = (np.concatenate([binary_bytes(c)[0] for c in part.column(x).chunks]).view(np.int32).astype(np.int64) for x in ("term", "times"))
            counts = np.concatenate([binary_bytes(c)[1] for c in part.column("term").chunks]) // 4
            place = np.repeat(np.arange(len(ids)), counts)
            length = 20 * (50 + 50 * n * held // words)
            adds = weights[term] * (1_000_000_000 * times // (1000 * times + length[place]))
            order = np.argsort(term, kind="stable")
            order = order[adds[order] > 0]
            place, adds, ends = place[order], adds[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
            for i, ask in enumerate(asks):
                found = [(place[ends[t] : ends[t + 1]], adds[ends[t] : ends[t + 1]]) for t in ask.tolist() if ends[t] < ends[t + 1]]
                top[i] = hybrid_search(found, ids, k, top[i])

        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(b.num_rows for b in block) >= BLOCK:
                search(block)
                block = []
        if block:
            search(block)
        sizes = [len(s) for s, _ in top]
        which = pa.array(np.repeat(np.arange(len(top)), sizes))
        yield pa.RecordBatch.from_arrays([names.take(which), *(pa.array(np.concatenate([x[i] for x in top])) for i in (1, 0))], ["item_id", "doc_id", "score"])

    return lists.mapInArrow(run, kind)


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 16 << 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each of ``items (item_id, text)`` best.

    A term counts more the fewer documents hold it, and more the oftener a
    document holds it for its length.  Every task searches its own documents,
    and the best of all tasks are merged.  Items are sent to the tasks in
    blocks of about ``block_bytes`` of text, one pass over the corpus each.

    Equal scores go to the smaller id; repeated rows are separate documents.
    Documents with a null id take no part.  Null and wordless texts match
    nothing.  Rows of ``items`` that share an id are one item with the terms
    of all; a null id is one too.
    """
    asked = items.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    kind = f"item_id {asked.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    parts = (asked.filter(block == b).toArrow() for b in range(blocks))
    found = reduce(DataFrame.unionByName, [_searched(documents, part, k, kind, id_column, text_column) for part in parts if part.num_rows], documents.sparkSession.createDataFrame([], kind))
    # Each task found up to k documents for an item; they are merged in parts first.
    order = [F.desc("score"), "doc_id"]
    within = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    some = found.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
