"""Toxicity and language models: segment search against brute force, and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made import documents, odd_texts, words
from panelkit.llm.language_id import SLOTS, fit_languages, languages_of, spectrum, summed
from panelkit.llm.queries import document_languages, table, toxicity_scores
from panelkit.llm.toxicity import fit_toxicity, maximal_segments, toxic_passages
from pyspark.sql import functions as F


def plain_segments(scores: list[float], start: int = 0) -> list[tuple[int, int, float]]:
    """By definition: the best segment, then the same on either side of it."""
    best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    i, j = -best[2], -best[2] - best[1]
    return [*plain_segments(scores[:i], start), (start + i, start + j, best[0]), *plain_segments(scores[j:], start + j)]


def test_segments_equal_the_definition():
    pick = random.Random(4)
    for _ in range(300):
        scores = [pick.choice([-5, -3, -2, -1, 1, 2, 4]) + pick.random() / 1000 for _ in range(pick.randrange(14))]
        got = maximal_segments(np.array(scores))
        assert [x[:2] for x in got] == [x[:2] for x in plain_segments(scores)]


# "blarg" and words that begin with "snorf" are made up for the test and stand for insults.
def _labelled(spark):
    pick, texts, labels = random.Random(1), [], []
    for i in range(400):
        w = words(i, 60)
        if i % 5 == 0:
            w[10 + i % 9], w[20] = "Blarg", f"snorf{pick.randrange(50)}"
        texts.append(" ".join(w))
        labels.append((i, int(i % 5 == 0)))
    return documents(spark, texts), spark.createDataFrame([*labels, (None, 1), (3, None), (9999, 0)], "doc_id long, toxic int")


def test_toxic_passages_are_found_in_unseen_texts(spark):
    rows, labels = _labelled(spark)
    model = fit_toxicity(rows, labels)
    new = documents(spark, [" ".join([*words(1000, 40), "snorf77", "blarg", *words(1001, 40)]), " ".join(words(1002, 80)), *odd_texts()], repeat=True)
    got = toxic_passages(new, model).orderBy("doc_id").collect()
    assert got[0]["score"] > 0.5 and all(r["score"] < 0.5 for r in got[1:]) and len(got) == 13
    text, passage = new.filter("doc_id = 0").first()["text"], got[0]["passages"][0]
    assert text[passage["start"] : passage["end"]] == "snorf77 blarg"


def test_toxicity_without_labels_is_low(spark):
    rows, labels = _labelled(spark)
    for none in (labels.limit(0), labels.filter("toxic = 0")):
        assert toxic_passages(rows, fit_toxicity(rows, none)).agg(F.max("score")).first()[0] < 0.5
    assert toxic_passages(rows.limit(0), fit_toxicity(rows.limit(0), labels)).count() == 0


def test_few_labels_still_rank_toxic_texts_first(spark):
    """Twelve toxic texts, each with one of two insults made up for the test."""
    texts = [" ".join([*words(i, 40), *([("blarg", "snorf")[i % 2]] if i % 7 < 1 else [])]) for i in range(84)]
    labels = spark.createDataFrame([(i, int(i % 7 < 1)) for i in range(84)], "doc_id long, toxic int")
    new = documents(spark, [" ".join([*words(2000 + i, 40), *(["blarg"] if i < 5 else [])]) for i in range(20)])
    scores = [r["score"] for r in toxic_passages(new, fit_toxicity(documents(spark, texts), labels)).orderBy("doc_id").collect()]
    assert min(scores[:5]) > max(scores[5:])


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    toxic = toxicity_scores(spark, folder).join(table(spark, folder, "labels"), "doc_id").filter("held_out").toPandas()
    assert ((toxic.score >= 0.5) == (toxic.toxic == 1)).mean() > 0.93
    lang = document_languages(spark, folder).join(table(spark, folder, "documents"), "doc_id").filter("held_out and lang is not null").toPandas()
    assert (lang.lang == lang.lang_pred).mean() > 0.97


def test_languages_of_odd_texts(spark):
    texts = [" ".join(f"{'ka' if i % 2 else 'zu'}{w}" for w in words(i, 30)) for i in range(60)]
    rows = documents(spark, texts).withColumn("lang", F.expr("if(doc_id % 7 = 0, null, if(doc_id % 2 = 1, 'kk', 'zz'))"))
    model = fit_languages(rows)
    got = languages_of(rows, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["kk" if i % 2 else "zz" for i in range(60)]
    odd = [r["lang_pred"] for r in languages_of(documents(spark, [*odd_texts(), "123 !?"]), model).orderBy("doc_id").collect()]
    assert [x == "und" for x in odd] == [True, True, True, *[False] * 7, True]
    unknown = fit_languages(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in languages_of(rows, unknown).collect()} == {"und"}
    assert languages_of(rows.limit(0), model).count() == 0


def test_more_languages_than_allowed_are_an_error(spark):
    rows = spark.createDataFrame([(1, "one text", "aa"), (2, "other text", "bb")], "doc_id long, text string, lang string")
    assert fit_languages(rows, most_languages=2).languages == ["aa", "bb"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(rows, most_languages=1)


def test_contradicting_labels_mean_toxic(spark):
    rows, labels = _labelled(spark)
    both = labels.unionByName(labels.withColumn("toxic", F.lit(0)))
    assert fit_toxicity(rows, both) == fit_toxicity(rows, labels)


def test_every_language_is_learnt(spark):
    """Invented languages, each with its own ending of words; most have a few rows only."""
    name = lambda i: f"{chr(97 + i % 26)}{chr(97 + i // 26)}"
    rows = [(n, " ".join(w + name(i) * 2 for w in words(n, 20)), name(i)) for n, i in enumerate([*range(300), *range(300), *range(300), *([7] * 3000)])]
    table_of = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(table_of, least_rows=3)
    assert len(model.languages) == 300
    got = languages_of(table_of, model).join(table_of, "doc_id")
    assert got.filter("lang = lang_pred").count() > 0.95 * len(rows)


def test_batched_products_equal_the_kernel():
    texts = ["", "a", *(" ".join(words(i, 1 + 20 * i)) for i in range(9))]
    slots = [spectrum(t) for t in texts]
    unit = np.zeros((SLOTS, len(slots)), np.float32)
    for i, s in enumerate(slots):
        unit[s, i] = 1 / max(1, len(s)) ** 0.5
    want = [[len(set(a) & set(b)) / max(1, len(a) * len(b)) ** 0.5 for b in slots] for a in slots]
    for at_once in (3, 100):
        assert np.allclose(summed(unit, slots, at_once), want, atol=1e-5)
