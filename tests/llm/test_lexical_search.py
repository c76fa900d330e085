"""Ranked lexical search against a plain scan of all documents."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
from made import documents, odd_texts, words
from panelkit.llm.lexical_search import hybrid_search, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_ranking(texts: list[tuple[int, str | None]], items: dict[int, str], k: int) -> list[tuple[int, int, int, int]]:
    held = [(i, c) for i, t in texts if (c := Counter(TERM.findall((t or "").translate(LOWER))))]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in sorted(items.items()):
        weight = {t: floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) for t in set(TERM.findall(text.translate(LOWER)))}
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return out


def test_ranking_equals_a_plain_scan(spark):
    texts = [*odd_texts(), "same text here", "same text here", *(" ".join(words(i, 5 + i % 40, 60)) for i in range(300))]
    items = {1: "w1 w2, W3!", 2: "same W59", 3: "nothing-known", 4: "çödé c", 5: " ".join(words(7, 40, 60))}
    asked = spark.createDataFrame([*items.items(), (6, None), (7, " ,.")], "item_id int, text string")
    got = ranked_documents(documents(spark, texts), asked, k=12)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in got.schema] == ["item_id int", "rank int", "doc_id bigint", "score bigint"]
    want = plain_ranking(list(enumerate(texts)), items, 12)
    assert [tuple(r) for r in got.orderBy("item_id", "rank").collect()] == want
    in_blocks = ranked_documents(documents(spark, texts), asked, k=12, block_bytes=120)
    assert [tuple(r) for r in in_blocks.orderBy("item_id", "rank").collect()] == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c"), (3, "d"), (4, "e")], "doc_id long, text string")
    item = spark.createDataFrame([("x", "a"), ("x", "b"), (None, "c")], "item_id string, text string")
    got = ranked_documents(rows, item).orderBy("item_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [(None, 1, 2), ("x", 1, 1), ("x", 2, 1)]
    assert ranked_documents(rows.limit(0), item).count() == 0 == ranked_documents(rows, item.limit(0)).count()


def test_hybrid_search_over_several_blocks_skips_nothing_that_counts():
    random = np.random.default_rng(3)
    k, top, everything = 7, (np.zeros(0, np.int64), np.zeros(0, np.int64)), []
    for block in range(3):
        ids = random.permutation(20_000) + 20_000 * block
        lists = []
        for share in (0.0005, 0.002, 0.01, 0.1, 0.5, 0.9):
            places = np.flatnonzero(random.random(len(ids)) < share)
            lists.append((places, random.integers(1, int(40 / share**0.3), len(places))))
        sums = np.zeros(len(ids), np.int64)
        for places, adds in lists:
            sums[places] += adds
        everything += zip((-sums).tolist(), ids.tolist())
        top = hybrid_search(lists, ids, k, top)
        assert list(zip((-top[0]).tolist(), top[1].tolist())) == sorted(everything)[:k]
