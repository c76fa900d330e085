"""How likely texts are under a hidden Markov language model learnt from a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import for_tasks, materialised, packed_binary, pieces
from panelkit.llm.hidden_markov import HiddenMarkov
from panelkit.llm.vector_blocks import matrix

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: The token that ends every text; no word is empty.
END = b""
#: Weight of a word never seen, in tokens.
UNSEEN = 0.1
#: Tokens of a stretch in which long texts are learnt, and of the stretches learnt at once.
STRETCH, AT_ONCE = 512, 1 << 18
#: Steps over pairs of neighbouring symbols before the one over whole texts, and pseudo-tokens that every state shows as the whole corpus does.
PAIR_STEPS, PRIOR = 24, 50.0
#: Tasks of a step over pairs, at most, and the pairs for each; a task sends counts of all symbols.
PAIR_TASKS, TASK_PAIRS = 12, 1 << 21
#: First symbols whose pairs are added up together, and pairs learnt at once.
BAND, BLOCK = 64, 1 << 18


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and the end."""
    words = (text or b"").translate(LOWER).split()
    words.append(END)
    return words


def all_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What ``tokens`` finds in many texts: the distinct words, each token's place among them, and how many each text has."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    ended = pc.binary_join_element_wise(bare, pc.if_else(pc.equal(bare, ""), "", " "), "")  # what follows the last space is the end
    split = pc.ascii_split_whitespace(ended)
    found = split.flatten().dictionary_encode()
    return found.dictionary.view(pa.binary()), np.asarray(found.indices), np.asarray(pc.list_value_length(split))


@dataclass(frozen=True)
class Symbols:
    """What tasks know of the words, and the hidden Markov model over their symbols.

    Common words are symbols by themselves; the others share a symbol with
    words of the same ending, within which each has its share of the counts.
    ``words`` are those whose counts (``seen``) every task knows, the commonest
    first; those from ``own`` on share symbols.  ``mass`` is each symbol's total
    weight: its tokens, ``UNSEEN`` for each distinct word, and for each ending
    as much for a word not seen.
    """

    words: pa.Array
    seen: np.ndarray
    own: int
    mass: np.ndarray
    hidden: HiddenMarkov

    def numbers(self, words: pa.Array | list[bytes]) -> np.ndarray:
        """Each word's number among the common ones, or -1."""
        found = pc.index_in(words if isinstance(words, pa.Array) else pa.array(words, pa.binary()), self.words)
        return np.asarray(found.fill_null(-1)).astype(np.int64)

    def symbols(self, words: pa.Array | list[bytes], numbers: np.ndarray) -> np.ndarray:
        """Each word's symbol: its own, or that of its last three bytes."""
        out = numbers.copy()
        shared = np.flatnonzero((numbers < 0) | (numbers >= self.own))
        last = pc.binary_slice((words if isinstance(words, pa.Array) else pa.array(words, pa.binary())).take(pa.array(shared)), -3).dictionary_encode()
        endings = np.array([crc32(e) for e in last.dictionary.to_pylist()], np.int64) % (len(self.mass) - self.own)
        out[shared] = self.own + endings[np.asarray(last.indices)]
        return out

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts, one after the other, and how many each text has."""
        words, places, lengths = all_tokens(texts)
        return self.symbols(words, self.numbers(words))[places], lengths


@dataclass(frozen=True)
class TextModel:
    """A language model: ``counts (word, n)`` of all words stay a table; ``total`` tokens, ``distinct`` ones."""

    counts: DataFrame
    total: int
    distinct: int
    symbols: Symbols


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in the binary column ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        waiting, held = [counts], 0
        for batch in pieces(batches, "text"):
            words, places, _ = all_tokens(batch.column("text"))
            waiting.append(pa.table({"word": words, "n": np.bincount(places, minlength=len(words))}))
            if (held := held + len(words)) > 1 << 20:
                counts = pa.concat_tables(waiting).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
                waiting, held = [counts], 0
                if len(counts) > 500_000:
                    yield from counts.to_batches()
                    waiting = [counts.slice(0, 0)]
        yield from pa.concat_tables(waiting).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(texts: DataFrame, model: Symbols) -> Symbols:
    """One Baum-Welch step: tasks add up expected counts, Spark sums them over all tasks by symbol."""
    states, size = len(model.hidden.start), len(model.mass)
    sent = for_tasks(texts, model)  # the common words, and symbols x states numbers

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        totals = np.zeros((size + 1 + states, states))  # shown symbols, the first state, moves from each state
        for batch in pieces(batches, "text"):
            symbols, lengths = fitted.encoded(batch.column("text"))
            parts = -(-lengths // STRETCH)
            stretches = np.full(parts.sum(), STRETCH)
            stretches[np.cumsum(parts) - 1] = lengths - (parts - 1) * STRETCH
            ends = np.cumsum(stretches)
            for group in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // AT_ONCE)) + 1):
                start, moves, found, counts = fitted.hidden.expected_counts(symbols[ends[group[0]] - stretches[group[0]] : ends[group[-1]]], stretches[group])
                totals[found] += counts
                totals[size] += start
                totals[size + 1 :] += moves
        used = np.flatnonzero(totals.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(totals[used]), pa.list_(pa.float64()))], ["place", "counts"])

    return _summed(texts.mapInArrow(run, "place int, counts array<double>"), model)


def _summed(found: DataFrame, model: Symbols) -> Symbols:
    """The model that follows from the tasks' expected counts."""
    states, size = len(model.hidden.start), len(model.mass)
    sums = found.groupBy("place").agg(F.array(*(F.sum(F.col("counts")[s]) for s in range(states))).alias("counts"))
    totals = np.zeros((size + 1 + states, states))
    rows = sums.toArrow()
    if rows.num_rows:
        totals[np.asarray(rows.column("place"))] = matrix(rows.column("counts"))
    return replace(model, hidden=HiddenMarkov.from_counts(totals[size], totals[size + 1 :], totals[:size], model.mass / model.mass.sum(), PRIOR))


def symbol_pairs(texts: DataFrame, model: Symbols) -> DataFrame:
    """``(pair, n)``: how often each symbol follows each other one; the end comes before a text's first word.

    Tasks send the pairs of each band of first symbols as one row: the gaps
    between them in order, and their counts.  Bands are added up one at a time.
    """
    size, sent = len(model.mass), for_tasks(texts, model)
    width = size * BAND

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            bands, cells = np.divmod(pairs, width)
            starts = np.flatnonzero(np.diff(bands, prepend=-1))
            gaps = np.diff(cells, prepend=0)
            gaps[starts] = cells[starts]
            sizes = np.diff(starts, append=len(pairs))
            columns = [pa.array(bands[starts], pa.int32()), *(packed_binary(x.astype(np.uint32), sizes, 4) for x in (gaps, n))]
            return pa.RecordBatch.from_arrays(columns, ["band", "gaps", "n"])

        held = 0
        for batch in pieces(batches, "text"):
            symbols, lengths = fitted.encoded(batch.column("text"))
            before, ends = np.roll(symbols, 1), np.cumsum(lengths)
            before[ends - lengths] = symbols[ends - 1]
            waiting.append(before * size + symbols)
            if (held := held + len(symbols)) > 1 << 22:
                yield counted()
                held = 0
        if waiting:
            yield counted()

    def added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for gaps, n in zip(batch.column("gaps"), batch.column("n")):
                total[np.cumsum(np.frombuffer(gaps.as_buffer(), np.uint32), dtype=np.int64)] += np.frombuffer(n.as_buffer(), np.uint32)
        cells = np.flatnonzero(total)
        yield from pa.table({"pair": cells + key[0].as_py() * width, "n": total[cells]}).to_batches(1 << 16)

    return texts.mapInArrow(run, "band int, gaps binary, n binary").groupBy("band").applyInArrow(added, "pair long, n long")


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """The pairs in few rows, which every step reads again: ``pairs`` and ``n``, each joined 64-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            found = pa.Table.from_batches(waiting)
            waiting.clear()
            return pa.RecordBatch.from_arrays([packed_binary(found.column(c).to_numpy(), np.array([len(found)]), 8) for c in ("pair", "n")], ["pairs", "n"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK:
                yield block()
        if waiting:
            yield block()

    return pairs.mapInArrow(run, "pairs binary, n binary")


def _trained_on_pairs(blocks: DataFrame, model: Symbols) -> Symbols:
    """One step over the pairs of the whole corpus."""
    size, sent = len(model.mass), for_tasks(blocks, model.hidden)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hidden = sent()
        totals = np.zeros((size + 1 + len(hidden.start), len(hidden.start)))
        for batch in batches:
            for pairs, n in zip(batch.column("pairs"), batch.column("n")):
                first, second = np.divmod(np.frombuffer(pairs.as_buffer(), np.int64), size)
                start, moves, shown = hidden.expected_pair_counts(first, second, np.frombuffer(n.as_buffer(), np.int64))
                totals[:size] += shown
                totals[size] += start
                totals[size + 1 :] += moves
        used = np.flatnonzero(totals.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(totals[used]), pa.list_(pa.float64()))], ["place", "counts"])

    return _summed(blocks.mapInArrow(run, "place int, counts array<double>"), model)


def fit_text_model(documents: DataFrame, states: int = 16, own_words: int = 1 << 14, endings: int = 1 << 10, common_words: int = 1 << 17, text_column: str = "text") -> TextModel:
    """Learn word counts and a hidden Markov model from all ``documents``; a null text counts as an empty one.

    Counts of all words stay in a table.  Tasks get up to ``common_words`` most
    frequent ones, and the hidden model's ``own_words + endings`` symbols in
    ``states`` states, so what is sent to them doesn't grow with the corpus.
    Every step takes the whole corpus: the first ones find out what the states
    are from how often each symbol follows each other one, which is counted
    once; the last one is a Baum-Welch step over the texts.
    Long texts are learnt in stretches.  Without documents every word is as
    unlikely as any other.
    """
    texts = documents.select(F.col(text_column).cast("binary").alias("text"))
    counts = materialised(word_counts(texts))
    total, distinct, ended = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(F.max(F.when(F.octet_length("word") == 0, F.col("n"))), F.lit(0))).first()
    words = counts.filter(F.octet_length("word") > 0).withColumn("level", F.floor(F.log2("n") * 16))
    levels, held, least = sorted(words.groupBy("level").count().collect(), reverse=True), 0, 1 << 20
    for level, n in levels:  # at most 64 x 16 levels of frequency
        if (held := held + n) > common_words:
            break
        least = level
    top = words.filter(F.col("level") >= least).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    known = pa.concat_arrays([pa.array([END]), *top.column("word").chunks])
    seen = np.append(ended, np.asarray(top.column("n"))).astype(np.int64)
    own = min(own_words, len(known))
    shared = np.zeros((endings, 2), np.int64)  # tokens and distinct words of each ending, without words that have their own symbol
    for at, n, different in words.groupBy((F.crc32(F.substring("word", -3, 3)) % endings).cast("int")).agg(F.sum("n"), F.count("n")).collect():
        shared[at] = n, different
    for word, n in zip(known[1:own].to_pylist(), seen[1:own].tolist()):
        shared[crc32(word[-3:]) % endings] -= n, 1
    mass = np.concatenate((seen[:own] + UNSEEN, shared[:, 0] + UNSEEN * (shared[:, 1] + 1)))
    usual, random = mass / mass.sum(), np.random.default_rng(1)
    apart = usual[:, None] * random.gamma(1.0, size=(len(mass), states))
    hidden = HiddenMarkov.from_counts(np.ones(states), np.ones((states, states)) + states * np.eye(states), apart, usual, 1e-4)
    symbols = Symbols(known, seen, own, mass, hidden)
    if ended:
        blocks = materialised(_in_blocks(symbol_pairs(texts, symbols)))
        found = blocks.agg(F.sum(F.octet_length("n"))).first()[0] // 8
        blocks = blocks.coalesce(min(PAIR_TASKS, found // TASK_PAIRS + 1))
        for _ in range(PAIR_STEPS):
            symbols = _trained_on_pairs(blocks, symbols)
        symbols = _trained(texts, symbols)
    return TextModel(counts, total, distinct, symbols)


def text_likelihoods(documents: DataFrame, model: TextModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)``: log10 probability of every whole text.

    ``score`` is that of the hidden Markov model: the forward recursion over
    the text's symbols, and each word's share of its symbol.  ``base_score``
    takes every token by itself.  ``n_known`` tokens occur in the corpus that
    was learnt.  Tasks score what they know; only rarer words are joined with
    the table of counts, once for each text that holds them.

    A null text is an empty one, which has its end only.  Rows that are equal
    in id and text are scored together and returned one by one, null ids too;
    other columns are ignored.
    """
    total = float(np.log10(model.total + UNSEEN * (model.distinct + 1)))
    sent = for_tasks(documents, model.symbols)
    names = ["id", "digest", "word", "times", "copies", "tokens", "known", "base", "score"]

    def rows(batch: pa.RecordBatch, words: pa.Array, *numbers: np.ndarray | int) -> pa.RecordBatch:
        columns = [pa.array(np.broadcast_to(x, len(words)).astype(t)) for x, t in zip(numbers, [np.int64] * 4 + [np.float64] * 2)]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), words, *columns], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent()
        alone, weight = np.log10(fitted.seen + UNSEEN), np.log10(fitted.mass)
        for batch in pieces(batches, "text"):
            words, places, lengths = all_tokens(batch.column("text"))
            numbers = fitted.numbers(words)
            symbols = fitted.symbols(words, numbers)
            common, texts = numbers >= 0, np.repeat(np.arange(len(lengths)), lengths)
            share = np.where(common, alone[numbers], 0.0)
            inside = np.where(symbols >= fitted.own, share - weight[symbols], 0.0)  # a word's part of the symbol it shares
            known, base, within = (np.bincount(texts, x[places], len(lengths)) for x in (common & (fitted.seen[numbers] > 0), share, inside))
            score = within + fitted.hidden.log10_likelihood(symbols[places], lengths)
            # No word holds a space, so a text's own row meets none in the table, and such rows spread over tasks.
            own = pa.array([b" %d" % d for d in batch.column("digest").to_pylist()], pa.binary())
            yield rows(batch, own, 0, 1, lengths, known, base - lengths * total, score)
            rare = np.flatnonzero(~common[places])
            found, times = np.unique(texts[rare] * len(words) + places[rare], return_counts=True)
            of, word = np.divmod(found, len(words))
            yield rows(batch.select(["id", "digest"]).take(pa.array(of)), words.take(pa.array(word)), times, 0, 0, 0, 0, 0)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).cast("binary").alias("text"))
    found = texts.mapInArrow(run, "id long, digest long, word binary, times long, copies long, tokens long, known long, base double, score double")
    share = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)
    joined = found.join(model.counts, "word", "left").withColumn("share", share)
    known = F.col("known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    sums = joined.groupBy("id", "digest").agg(F.sum("copies").alias("copies"), F.sum("tokens").alias("tokens"), F.sum(known).alias("known"), F.sum(F.col("base") + F.col("share")).alias("base"), F.sum(F.col("score") + F.col("share")).alias("score"))
    each = lambda name: F.col(name) / F.col("copies")
    return sums.select(F.col("id").alias("doc_id"), each("tokens").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"), each("base").alias("base_score"), each("score").alias("score"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")
