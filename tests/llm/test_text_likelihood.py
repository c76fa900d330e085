"""The hidden Markov language model: all paths by brute force, and probabilities of held-out texts."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from made import documents, odd_texts, words
from panelkit.llm.hidden_markov import HiddenMarkov
from panelkit.llm.text_likelihood import all_tokens, fit_text_model, symbol_pairs, text_likelihoods, tokens
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model():
    random = np.random.default_rng(1)
    start, moves, shown = random.random(3), random.random((3, 3)), random.random((5, 3))
    return HiddenMarkov(start / start.sum(), moves / moves.sum(1, keepdims=True), shown / shown.sum(0))


SEQUENCES = [[0, 1, 2, 3], [4], [2, 2], [1, 0, 4, 3, 2, 1], [3, 3]]


def paths(model, sequence):
    for path in product(range(3), repeat=len(sequence)):
        p = model.start[path[0]] * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
        yield path, p * np.prod([model.shown[x, s] for x, s in zip(sequence, path)])


def test_likelihood_and_counts_equal_the_sum_over_all_paths(model):
    joined, lengths = np.concatenate(SEQUENCES), np.array([len(s) for s in SEQUENCES])
    assert np.allclose(model.log10_likelihood(joined, lengths), [log10(sum(p for _, p in paths(model, s))) for s in SEQUENCES])
    start, moves, shown = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s in SEQUENCES:
        whole = sum(p for _, p in paths(model, s))
        for path, p in paths(model, s):
            start[path[0]] += p / whole
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / whole
            for x, state in zip(s, path):
                shown[x, state] += p / whole
    got = model.expected_counts(joined, lengths)
    assert np.allclose(got[0], start) and np.allclose(got[1], moves) and got[2].tolist() == [0, 1, 2, 3, 4] and np.allclose(got[3], shown)


def test_pair_counts_equal_those_of_two_step_sequences(model):
    pairs, times = np.array([[0, 1], [4, 4], [2, 3]]), np.array([3, 1, 2])
    start, moves, shown = model.expected_pair_counts(*pairs.T, times)
    repeated = np.repeat(pairs, times, axis=0)
    got = model.expected_counts(repeated.ravel(), np.full(len(repeated), 2))
    assert np.allclose(got[0], start) and np.allclose(got[1], moves) and np.allclose(got[3], shown[got[2]])


def test_long_sequences_do_not_underflow(model):
    long = np.tile([0, 1, 2, 3, 4], 2000)
    part = model.log10_likelihood(long, np.array([len(long)]))[0]
    assert np.isfinite(part) and part < -3000


def test_many_texts_are_split_like_single_ones():
    texts = [b" a\x0bB \t\r\n c\x1c d\xc2\xa0e\xc2\x85F \x00 g ", None, b"", b" \n", b"\xff\xfe Z\xff", b"b  A"]  # made up, partly no UTF-8
    found, places, lengths = all_tokens(pa.array(texts, pa.binary())[1:])
    assert [found[i].as_py() for i in places] == [w for t in texts[1:] for w in tokens(t)]
    assert lengths.tolist() == [len(tokens(t)) for t in texts[1:]]
    assert [w.as_py() for w in all_tokens(pa.array(texts[:1]))[0]] == tokens(texts[0])


def two_languages(n: int, seed: int) -> list[str]:
    """Made-up texts in one of two languages, whose words end differently."""
    return [" ".join(w + ("xa" if i % 2 else "yo") for w in words(seed + i, 40)) for i in range(n)]


@pytest.mark.parametrize("sizes", [{}, {"own_words": 50, "endings": 64, "common_words": 100}])
def test_probabilities_of_unseen_texts(spark, sizes):
    learnt, new = two_languages(300, 0), [*two_languages(40, 5000), *odd_texts()]
    fitted = fit_text_model(documents(spark, learnt), states=4, **sizes)
    counts = Counter(w for t in learnt for w in tokens(t.encode()))
    total, distinct = counts.total(), len(counts)
    assert (fitted.total, fitted.distinct) == (total, distinct)
    got = text_likelihoods(documents(spark, new, repeat=True), fitted).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == [*range(len(new)), len(new) - 1]
    for r in got:
        found = tokens((new[r["doc_id"]] or "").encode())
        assert (r["n_tokens"], r["n_known"]) == (len(found), sum(counts[w] > 0 for w in found))
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found), rel=1e-9)
        assert r["score"] < 0
    assert all(r["score"] > r["base_score"] + 5 for r in got[:40])


def test_every_text_shapes_the_states(spark):
    """Pairs are counted over all texts, with the end before each first word."""
    texts = two_languages(50, 2)
    symbols = fit_text_model(documents(spark, texts), states=2).symbols
    size, expected = len(symbols.mass), Counter()
    for text in texts:
        found = tokens(text.encode())
        places = symbols.symbols(found, symbols.numbers(found)).tolist()
        expected.update(a * size + b for a, b in zip([places[-1], *places], places))
    raw = documents(spark, texts).selectExpr("cast(text AS binary) AS text")
    assert {r["pair"]: r["n"] for r in symbol_pairs(raw, symbols).collect()} == expected


def test_symbols_share_all_probability(spark):
    """One-token continuations of any text, unseen words of every ending included, sum to one."""
    fitted = fit_text_model(documents(spark, two_languages(60, 1)), states=3, own_words=40, endings=4, common_words=60)
    symbols, counts = fitted.symbols, {bytes(r["word"]): r["n"] for r in fitted.counts.collect()}
    assert np.allclose(symbols.hidden.shown.sum(0), 1)
    known = list(counts)
    place = symbols.symbols(known, symbols.numbers(known))
    inside = np.zeros(len(symbols.mass))
    np.add.at(inside, place, [counts[w] + 0.1 for w in known])
    inside[symbols.own :] += 0.1
    assert np.allclose(inside, symbols.mass)


def test_null_ids_and_empty_tables(spark):
    rows = documents(spark, two_languages(20, 3))
    nothing = fit_text_model(rows.limit(0))
    assert {(r["n_known"], r["base_score"]) for r in text_likelihoods(rows, nothing).collect()} == {(0, 0.0)}
    fitted = fit_text_model(rows)
    no_ids = text_likelihoods(rows.withColumn("doc_id", F.lit(None).cast("long")), fitted)
    assert no_ids.count() == 20 and text_likelihoods(rows.limit(0), fitted).count() == 0
