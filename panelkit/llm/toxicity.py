"""Toxic passages by maximum-scoring segments of word log-odds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import exp, log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import for_tasks, materialised, pieces

WORD = regex.compile(r"\w+")
#: Beginnings of a word that count as features of their own, for inflected and joined words.
STEMS = (4, 5, 6)
#: Score of a word that tells nothing; segments must outweigh the words between their toxic ones.
DRIFT = -0.25
#: Parts of the sample; each is scored with what the others teach.
PARTS = 4


def features(word: str) -> list[str]:
    """A lower-case word and its stems, most specific first."""
    return [word, *(word[:n] + "~" for n in reversed(STEMS) if len(word) >= n)]


class WordScores(dict):
    """Score of each word: that of its most certain feature, or the drift; computed when first asked for."""

    def __init__(self, odds: dict[str, tuple[float, float]]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        known = [self.odds[f] for f in features(word) if f in self.odds]
        score = max(known, key=lambda x: x[1])[0] if known else DRIFT
        if len(self) < 300_000:  # the rest is computed each time
            self[word] = score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a sequence, in linear time.

    They are disjoint and each is the best segment outside the others.  Only
    positive positions open or extend a segment, so the scan visits just these
    and takes running totals for the stretches between them.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[list[float]] = []  # start, end, total before, total after, last one with a smaller total before
    for at in np.flatnonzero(scores > 0).tolist():
        new = [at, at + 1, float(total[at]), float(total[at + 1]), -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(int(a), int(b), after - before) for a, b, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic features, extreme-value parameters of segment scores, and their calibration.

    ``decay`` and ``scale`` are lambda and K of the distribution of the best
    segment in ``n`` neutral words: ``P(S > s) = 1 - exp(-K n exp(-lambda s))``.
    ``weights`` turn a document's two statistics into a probability.
    """

    odds: dict[str, tuple[float, float]]
    decay: float
    scale: float
    weights: tuple[float, float, float]

    def evidence(self, score: float, words: int) -> float:
        """How far a segment's score lies beyond what chance gives in so many words: minus the log of its E-value."""
        return self.decay * score - log(self.scale * max(words, 1))

    def judge(self, segments: list[tuple[int, int, float]], words: int) -> tuple[float, list[tuple[int, int, float]]]:
        """A document's probability of being toxic, and its significant segments."""
        strong = [(a, b, e) for a, b, s in segments if (e := self.evidence(s, words)) > 3.0]  # E-value below 0.05
        z = self.weights[0] + self.weights[1] * min(sum(e for *_, e in strong), 40.0) / 10 + self.weights[2] * min(len(strong), 5)
        return 1 / (1 + exp(-max(-30.0, min(30.0, z)))), strong


def _text_counts(texts: DataFrame) -> DataFrame:
    """``(feature, toxic, clean)``: toxic and clean texts of each part that hold the feature, and the number of all texts under a null feature.

    Texts count once, so one that repeats a word a thousand times says no more than another.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts = [Counter() for _ in range(2 * PARTS)]
            for text, toxic, part in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "part"))):
                counts[part if toxic else PARTS + part].update({None, *(f for word in set(WORD.findall(text.lower())) for f in features(word))})
            found = list(set().union(*counts))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([side[f] for f in found], pa.int64()) for side in counts)], ["feature", *sides])

    sides = [f"{side}_{part}" for side in ("toxic", "clean") for part in range(PARTS)]
    sums = texts.mapInArrow(run, ", ".join(["feature string", *(f"{c} long" for c in sides)])).groupBy("feature").agg(*(F.sum(c).alias(c) for c in sides))
    return sums.select("feature", F.array(*sides[:PARTS]).alias("toxic"), F.array(*sides[PARTS:]).alias("clean"))


def _log_odds(counts: DataFrame, parts: Sequence[int], by_chance: float, prior: float) -> dict[str, tuple[float, float]]:
    """Features that more toxic texts of these parts hold than clean ones: log-odds under a Dirichlet prior, and how sure they are.

    The prior adds pseudo-texts, ``prior`` times as many as there are texts,
    that hold each feature as often as the whole sample does.  How sure a
    feature is comes from the likelihood ratio of two rates to one, as
    standard deviations.  The least that counts rises with the number of
    features compared, so that about ``by_chance`` neutral ones pass.
    """
    counts = counts.select("feature", *(sum(F.col(side)[p] for p in parts).alias(side) for side in ("toxic", "clean")))
    sums = counts.filter("feature is null").first()
    counts = counts.filter("feature is not null and toxic >= 3")
    if not sums or not sums["toxic"] or not sums["clean"] or not (compared := counts.count()):
        return {}
    added = (F.col("toxic") + F.col("clean")) * prior
    odds = lambda side: F.log((F.col(side) + added) / (F.lit(sums[side] + prior * (sums["toxic"] + sums["clean"]) + 1) - F.col(side) - added))
    weighed = lambda n: F.when(n > 0, n * F.log(n.cast("double"))).otherwise(0.0)
    fit = lambda n, of: weighed(n) + weighed(F.lit(of) - n) - weighed(F.lit(of))
    apart = fit(F.col("toxic"), sums["toxic"]) + fit(F.col("clean"), sums["clean"]) - fit(F.col("toxic") + F.col("clean"), sums["toxic"] + sums["clean"])
    scored = counts.select("feature", (odds("toxic") - odds("clean")).alias("odds"), F.sqrt(F.greatest(2 * apart, F.lit(0.0))).alias("z"))
    least = NormalDist().inv_cdf(1 - min(0.5, by_chance / compared))
    return {r["feature"]: (r["odds"], r["z"]) for r in scored.filter((F.col("z") > least) & (F.col("odds") > 1.5)).collect()}


def _extremes(tops: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Lambda and K of the best segment scores of clean texts, by the moments of the extreme-value distribution."""
    some = words > 0
    if some.sum() < 2:
        return 1.0, 0.01
    spread = max(float(np.std(tops[some])), 0.5)
    decay = np.pi / (spread * 6**0.5)
    return decay, float(np.exp(decay * tops[some].mean() - 0.5772 - np.log(words[some]).mean()))


def _calibrated(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic weights by Newton's method, with a light ridge so that separable samples converge.

    More evidence never lowers a score: a statistic that would is left out.
    """
    x, used = np.column_stack((np.ones(len(x)), x)), [0, 1, 2]
    while True:
        some, ridge, w = x[:, used], np.diag([1e-3, 0.05, 0.05])[np.ix_(used, used)], np.zeros(len(used))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(some @ w, -30, 30)))
            step = np.linalg.solve((some * (p * (1 - p))[:, None]).T @ some + ridge, some.T @ (toxic - p) - ridge @ w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        if len(used) == 1 or w[1:].min() >= 0:
            weights = dict(zip(used, w.tolist()))
            return weights[0], weights.get(1, 0.0), weights.get(2, 0.0)
        del used[1 + int(w[1:].argmin())]


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_documents: int = 40_000, by_chance: float = 0.1, prior: float = 0.05) -> ToxicityModel:
    """Learn from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most about ``most_documents`` labelled documents are used, chosen by a
    hash of the id, and read from the corpus once; the model holds words of
    these only.  A feature must stand out so far that ``by_chance`` neutral
    ones are expected to pass: such words would hide the toxic passages.  Each
    quarter of the sample is scored with log-odds of the other three, which
    calibrates segment scores on texts that the log-odds haven't seen; the
    final log-odds come from all.  A document with contradicting labels is
    toxic.  Rows with nulls are passed over.  Without both kinds of labels
    every text scores low.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    total = known.count()
    share = F.shiftrightunsigned(F.xxhash64(F.lit("toxicity"), "_id"), 33) / F.lit(float(1 << 31))
    # The sample's size is bounded, so its ids can be sent to every task.
    chosen = F.broadcast(known.filter(share < min(1.0, most_documents / max(total, 1))))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int")
    rows = documents.select("doc_id", "text").filter("text is not null")
    texts = materialised(rows.join(chosen, rows["doc_id"] == chosen["_id"]).select("text", (F.col("toxic") > 0).alias("toxic"), part.alias("part")))
    counts = materialised(_text_counts(texts).filter(F.col("feature").isNull() | (sum(F.col("toxic")[p] for p in range(PARTS)) >= 3)))
    learnt = lambda parts: _log_odds(counts, parts, by_chance, prior)
    unseen = [learnt([p for p in range(PARTS) if p != part]) for part in range(PARTS)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [WordScores(odds) for odds in unseen]
        for batch in pieces(batches, "text"):
            values = [np.fromiter(map(scores[p].__getitem__, WORD.findall(t.lower())), float) for t, p in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist())]
            segments = [[s for *_, s in maximal_segments(v)] for v in values]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([len(v) for v in values]), pa.array(segments, pa.list_(pa.float64()))], ["toxic", "words", "segments"])

    odds = learnt(range(PARTS))
    sample = texts.mapInArrow(run, "toxic boolean, words long, segments array<double>").collect()
    toxic = np.array([r["toxic"] for r in sample], float)
    if not len(toxic) or not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(odds, 1.0, 0.01, (-5.0, 0.0, 0.0))
    tops, words = np.array([max(r["segments"], default=0.0) for r in sample]), np.array([r["words"] for r in sample])
    decay, scale = _extremes(tops[toxic == 0], words[toxic == 0])
    model = ToxicityModel(odds, decay, scale, (0.0, 0.0, 0.0))
    strong = [[e for s in r["segments"] if (e := model.evidence(s, r["words"])) > 3.0] for r in sample]
    x = np.array([[min(sum(s), 40.0) / 10, min(len(s), 5)] for s in strong])
    return ToxicityModel(odds, decay, scale, _calibrated(x, toxic))


def without_toxic(documents: DataFrame, model: ToxicityModel, least_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """``documents`` without the rows whose text scores ``least_score`` or more; each row is judged by itself, whatever its id."""
    sent = for_tasks(documents, model)  # words of the sample at most

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        scores = WordScores(fitted.odds)
        for batch in pieces(batches, text_column):
            values = [np.array([scores[w] for w in WORD.findall((t or "").lower())], float) for t in batch.column(text_column).to_pylist()]
            yield batch.filter(pa.array([fitted.judge(maximal_segments(v), len(v))[0] < least_score for v in values], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def toxic_passages(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score, passages)``: how likely each whole text is toxic, and its toxic passages.

    A passage is a maximal-scoring segment whose score chance rarely gives in
    a text of that length: its first and last word, as character offsets, and
    minus the log of its E-value.  Null, empty and wordless texts have none.
    Every row is returned, repeated ones and null ids too; other columns are
    ignored.
    """
    sent = for_tasks(documents, model)  # words of the sample at most

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        scores = WordScores(fitted.odds)
        for batch in pieces(batches, "text"):
            out, found = [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                values = np.fromiter(map(scores.__getitem__, words), float, len(words))
                score, strong = fitted.judge(maximal_segments(values), len(words))
                out.append(score)
                spans = [m.span() for m in WORD.finditer(text)] if strong else []
                found.append([{"start": spans[a][0], "end": spans[b - 1][1], "evidence": e} for a, b, e in strong] if len(spans) == len(words) else [])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.float64()), pa.array(found, kind)], ["doc_id", "score", "passages"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, passages array<struct<start:int,end:int,evidence:double>>")
