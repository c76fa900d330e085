"""Source mixing and sharding: budgets, quotas and gapless slots."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest
from made import documents, odd_texts, words
from panelkit.llm.common import running_total
from panelkit.llm.sharding import balanced_shards, equal_text_rows
from panelkit.llm.source_mixing import mixed_sources, temperature_weights, words_in
from pyspark.sql import functions as F


def test_running_total_follows_the_key(spark):
    rows = [(i % 3 or None, i * 2**57 * (-1) ** i + i, i) for i in range(60)]
    got = running_total(spark.createDataFrame(rows, "g int, k long, n long"), ["g"], "k", F.col("n"), "before").collect()
    for r in got:
        assert r["before"] == sum(n for g, k, n in rows if g == r["g"] and k % 2**64 < r["k"] % 2**64)
    assert len(got) == 60


def test_words_in(spark):
    rows = documents(spark, odd_texts()).select("text", words_in("text").alias("n")).collect()
    assert [r["n"] for r in rows] == [len((r["text"] or "").encode().split()) for r in rows]


def test_weights_meet_limits(spark):
    sizes = {"a": 1000, "b": 100, "c": 10}
    table = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    limited = temperature_weights(table, 3.0)
    assert limited.most_repeats == pytest.approx(3.0, rel=1e-3) and limited.exponent == pytest.approx(1 - log(3) / log(100), abs=1e-3)
    assert min(r["repeats"] for r in limited.parts.collect()) == pytest.approx(1)
    assert temperature_weights(table, 1e9, target_entropy=0.8).entropy == pytest.approx(0.8, abs=1e-3)
    assert sum(r["repeats"] * r["tokens"] for r in temperature_weights(table, 5.0, budget=500.0).parts.collect()) == pytest.approx(500)


def test_mixture_has_the_planned_copies(spark):
    texts = [" ".join(words(i, 20 + i % 7)) for i in range(600)]
    rows = documents(spark, texts).withColumn("source", F.expr("if(doc_id < 400, 'big', if(doc_id < 500, 'small', null))"))
    got = mixed_sources(rows, most_repeats=2.5).collect()
    tokens, copies = defaultdict(int), Counter(r["doc_id"] for r in got)
    assert set(copies) == set(range(600)) and max(copies.values()) == 3
    for r in got:
        tokens[r["source"]] += len(r["text"].split())
    once = {s: sum(len(t.split()) for i, t in enumerate(texts) if ids[0] <= i < ids[1]) for s, ids in {"big": (0, 400), "small": (400, 500), None: (500, 600)}.items()}
    assert tokens["big"] == once["big"]
    most = min(once.values())
    for s in ("small", None):
        want = once[s] * (most / once[s]) ** (log(2.5) / log(once["big"] / most)) * 2.5
        assert want - 30 <= tokens[s] <= want + 1
    half = mixed_sources(rows, most_repeats=2.5, budget=sum(once.values()) / 4).collect()
    assert abs(sum(len(r["text"].split()) for r in half) - sum(once.values()) / 4) < 90


def test_many_sources_give_the_same_mixture(spark, monkeypatch):
    rows = documents(spark, [" ".join(words(i, 20)) for i in range(90)]).withColumn("source", F.expr("if(doc_id < 60, 'big', nullif(concat('s', doc_id % 3), 's0'))"))
    sent = sorted(tuple(r) for r in mixed_sources(rows).select("doc_id", "epoch").collect())
    monkeypatch.setattr("panelkit.llm.source_mixing.MOST_SENT", 1)
    assert sorted(tuple(r) for r in mixed_sources(rows).select("doc_id", "epoch").collect()) == sent


def test_mixture_of_odd_rows(spark):
    rows = documents(spark, odd_texts(), repeat=True).withColumn("epoch", F.lit("clash"))
    copies = Counter(r["doc_id"] for r in mixed_sources(rows).collect())
    assert set(copies) == set(range(len(odd_texts()))) and copies[len(odd_texts()) - 1] % 2 == 0
    assert mixed_sources(rows.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_even_and_keep_links(spark, shards):
    texts = ["hot"] * 150 + [f"pair {i // 2}" for i in range(60)] + [f"own {i}" for i in range(200)] + odd_texts()
    got = balanced_shards(equal_text_rows(documents(spark, texts, repeat=True)), shards).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(texts) + 1 and set(slots) == set(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = defaultdict(set)
    for r in got:
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert sum(len(homes[f"pair {i}"]) > 1 for i in range(30)) <= 1
    assert len(homes["hot"]) <= -(-150 * shards // len(got)) + 2


def test_shards_of_nothing_and_of_few_rows(spark):
    assert balanced_shards(equal_text_rows(documents(spark, ["a"]).limit(0)), 4).count() == 0
    assert sorted(r["shard"] for r in balanced_shards(equal_text_rows(documents(spark, ["a", "a", None])), 4).collect()) == [0, 1, 2]
