"""Document deduplication against brute-force versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash
from made import documents, odd_texts, words
from panelkit.llm import repeated_windows, simhash_dedup
from panelkit.llm.components import components
from panelkit.llm.line_dedup import without_repeated_lines
from panelkit.llm.simhash_dedup import GrayIndex, simhash_groups, without_near_copies
from panelkit.llm.substring_dedup import without_repeated_passages


def plain_fingerprint(text: str | None) -> int:
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], near) -> dict[int, int]:
    label = {n: n for n in nodes}
    while True:
        new = {a: min(label[b] for b in nodes if a == b or near(a, b)) for a in nodes}
        if new == label:
            return label
        label = new


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    long = words(1, 400)
    near = [" ".join([*long[:i], "changed", *long[i + 1 :]]) for i in range(0, 400, 40)]
    return [*odd_texts(), " ".join(long), *near, " ".join(long).upper(), *(" ".join(words(s, 50)) for s in range(2, 30)), ""]


def test_groups_equal_brute_force(spark, corpus):
    got = {r["doc_id"]: r for r in simhash_groups(documents(spark, corpus)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(corpus)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    want = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 5
    kept = without_near_copies(documents(spark, corpus))
    assert kept.columns == documents(spark, corpus).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    rows = documents(spark, ["a b c d", "a b c d", "e f g h"], repeat=True).unionByName(documents(spark, ["a b c d"]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "bucket", "component_id", "vector"))
    got = simhash_groups(rows).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got) == [(-1, 0), (-1, 0), (1, 0), (2, 2), (2, 2)]
    assert simhash_groups(rows.limit(0)).count() == 0


def test_large_buckets_are_split_without_losing_links(spark, corpus, monkeypatch):
    whole = simhash_groups(documents(spark, corpus)).orderBy("doc_id").collect()
    monkeypatch.setattr(simhash_dedup, "INDEXED", 3)
    assert simhash_groups(documents(spark, corpus)).orderBy("doc_id").collect() == whole


def test_gray_index_links_what_all_pairs_link():
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << random.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << random.integers(0, 64, 40, dtype=np.uint64)) for c in centres]))
    buckets = random.integers(0, 3, len(prints))
    label = list(range(len(prints)))
    for a, b in GrayIndex(buckets, prints).links(3, at_once=500):
        for i, j in zip(a, b):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    want = plain_components(list(range(len(prints))), lambda i, j: buckets[i] == buckets[j] and int(prints[i] ^ prints[j]).bit_count() <= 3)
    assert label == [want[i] for i in range(len(prints))]


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 5), (5, 5), (200, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "node long, near long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {7: 5, 5: 5}
    assert components(spark.createDataFrame([], "node long, near long")).count() == 0


def plain_passages(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if (key := tuple(w[i : i + size])) in seen:
                gone[i : i + size] = [True] * size
            seen.add(key)
        out.append((len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return out


def test_passages_equal_brute_force(spark, corpus):
    shared = words(500, 60)
    texts = [*corpus, *(" ".join([*words(600 + i, 15), *shared[i:], *words(700 + i, 15)]) for i in range(12)), " ".join(shared * 3)]
    got = without_repeated_passages(documents(spark, texts).repartition(7, "text")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["text"]) for r in got] == plain_passages(texts, 20)


def test_passages_in_buckets_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_windows, "COMPARED", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        shared = words(800, 24)  # windows over its edges differ, but share its word grams and so its bucket
        texts = [" ".join([*words(i % 20, 15), *shared, *words(900 + i % 20, 15)]) for i in range(60)]
        got = without_repeated_passages(documents(spark, texts).repartition(30, "doc_id")).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r["n_words"], r["n_removed"], r["text"]) for r in got] == plain_passages(texts, 20)


def test_windows_differ_if_any_byte_of_their_digests_does(spark):
    def windows(texts):
        return np.arange(len(texts)), np.zeros(len(texts), np.int64), np.full(len(texts), 7, np.uint64), np.array([int(t) for t in texts], np.uint64)

    texts = spark.createDataFrame([(1, b"1"), (2, b"2"), (3, b"1")], "doc_id long, text binary").repartition(3, "doc_id")
    assert [tuple(r) for r in repeated_windows.repeated_ranges(texts, windows).collect()] == [(3, 0, 0)]


def test_passages_of_empty_tables_null_ids_and_repeated_rows(spark):
    text = " ".join(words(5, 30))
    rows = documents(spark, [text], repeat=True).unionByName(documents(spark, [text]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "bucket", "component_id", "vector"))
    assert [(r["n_removed"], r["text"]) for r in without_repeated_passages(rows).collect()] == [(0, text)] * 3
    assert without_repeated_passages(rows.limit(0)).count() == 0


def plain_lines(texts: list[str | None], least: int) -> list[str | None]:
    seen, out = set(), []
    for text in texts:
        lines = (text or "").encode().split(b"\n")
        full = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for start, end in combinations(range(len(full) + 1), 2):
            run = tuple(lines[i].strip() for i in full[start:end])
            if sum(len(x.split()) for x in run) >= least:
                if run in seen:
                    gone.update(full[start:end])
                seen.add(run)
        kept, last = [], full[0] in gone if full else False
        for i, x in enumerate(lines):
            last = i in gone if i in full else last
            kept += [] if last else [x]
        out.append(None if text is None else b"\n".join(kept).decode())
    return out


def test_short_lines_at_the_end_of_a_repeated_run_go_too(spark):
    long = " ".join(words(7, 20))
    first = f"{long}\nthe end\n\nof it\n{long} more\nlast"
    texts = [first, first, f"own words\n{long}\nthe end\nown end", f"the end\n{long}", "of it\nlast"]
    got = without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [first, "", "own words\nown end", "the end", "of it\nlast"] == plain_lines(texts, 8)


def test_lines_equal_brute_force(spark):
    line = [" ".join(words(i, 3 + i % 9)) for i in range(40)]
    texts = [None, "", "\n\n \n", "short", "\n".join(line), "\n".join(["new line here", *line[5:20], "", "end"]), "\n\n".join(line[10:13]), "x y\n" * 50, "\n".join(line[30:]) + "\n" * 3000, f"  {line[8]} \nown words"]
    rows = documents(spark, texts)
    got = without_repeated_lines(rows.repartition(5, "text")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == plain_lines(texts, 8)
    assert [r["bucket"] for r in got] == list(range(len(texts)))
    assert got[0]["lines_removed"] == 0 and got[5]["lines_removed"] > 10
    assert without_repeated_lines(rows.limit(0)).count() == 0
