"""Byte-pair encoding and decoding of a corpus with a given vocabulary, by a pair occurrence index."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import for_tasks, packed_binary, pieces

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, as letter to byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """A byte-level vocabulary: merge rules by rank, token bytes and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for word, i in vocabulary.items():
            self.tokens[i] = bytes(letters[c] for c in word) if word not in self.special else word.encode()
        for word, i in self.special.items():
            self.tokens[i] = word.encode()
        self.of_byte = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.of_byte[b] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        pairs = self.left << 32 | self.right
        self.rank_order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge rule, or the number of rules if it has none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_order[at], len(self.pairs))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of tokens of each.

        An index holds the positions of every mergeable pair over all words.
        The active rank that comes first is applied to its whole list at once;
        the pairs that this makes get higher ranks and join their lists.
        """
        size = np.array([len(w) for w in words], np.int64)
        symbol = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n, none = len(symbol), len(self.pairs)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        ends = np.cumsum(size)[size > 0]
        after[ends - 1] = n  # past the last symbol of a word
        before[np.r_[0, ends[:-1]] if len(ends) else ends] = n
        # One place past the end stands for "none"; it keeps symbol -1, which no pair has.
        symbol, after, before = (np.append(x, np.int32(y)) for x, y in ((symbol, -1), (after, n), (before, n)))
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            at = at[(at < n) & (after[at] < n)]
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank < none], rank[rank < none]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]]).tolist()
            for start, stop, r in zip(cuts, [*cuts[1:], len(at)], rank[cuts].tolist()):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(at[start:stop])

        for start in range(0, n, 1 << 18):
            add(np.arange(start, min(n, start + (1 << 18)), dtype=np.int32))
        while active:
            r = heapq.heappop(active)
            at = np.concatenate(found) if len(found := index.pop(r)) > 1 else found[0]
            left, right = self.left[r], self.right[r]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs, every second from the left
                at = np.unique(at)
                new = np.r_[True, after[at[:-1]] != at[1:]]
                start = np.flatnonzero(new)
                at = at[(np.arange(len(at)) - start[np.cumsum(new) - 1]) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.joined[r], -1
            after[at] = after[gone]
            before[after[gone]] = at
            before[n] = n
            add(np.r_[before[at], at])
        left = np.flatnonzero(symbol[:n] >= 0)
        return symbol[left], np.diff(np.searchsorted(left, np.r_[0, np.cumsum(size)]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of tokens of each."""
        split = regex.compile(SPLIT).findall
        cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]
        number: dict[str, int] = {}
        parts, sizes = [], []
        for text in texts:
            before = len(parts)
            for i, piece in enumerate(cut(text) if any(s in text for s in self.special) else [text]):
                if i % 2:
                    parts.append(-1 - self.special[piece])
                else:
                    parts.extend([number.setdefault(w, len(number)) for w in split(piece)])
            sizes.append(len(parts) - before)
        ids, count = self.encode_words([w.encode() for w in number])
        part = np.array(parts, np.int64)
        start = np.r_[np.cumsum(count) - count, 0]
        count = np.r_[count, 0]
        length = np.where(part < 0, 1, count[np.maximum(part, -1)])
        at = np.repeat(start[np.maximum(part, -1)], length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out = ids[np.minimum(at, max(0, len(ids) - 1))] if len(ids) else np.zeros(len(at), np.int64)
        out = np.where(np.repeat(part < 0, length), np.repeat(-1 - part, length), out)
        text = np.repeat(np.arange(len(texts)), sizes)
        return out, np.bincount(text, weights=length, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a token sequence; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encoded(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, tokens, decoded)``: each text's token ids and the text they decode to.

    ``tokens`` is a binary string of little-endian unsigned 32-bit integers, as
    training readers map it into memory.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the tokenizers
    library's JSON format, read by the driver and sent to the tasks.  Special
    tokens are recognised in texts and none are added.  A null text counts as
    an empty one, which has no tokens.  Every row is returned, repeated ones
    and those with a null id too; other columns are ignored.
    """
    vocabulary = for_tasks(documents, BytePairs(tokenizer_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary()
        for batch in pieces(batches, "text"):
            ids, count = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum(count)
            for first in range(0, batch.num_rows, 512):  # decoded texts of few documents at a time
                size = count[first : first + 512]
                start = int(ends[first] - count[first])
                part = ids[start : start + int(size.sum())]
                words, cuts = part.tolist(), np.r_[0, np.cumsum(size)].tolist()
                texts = pa.array([coder.decode(words[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first : first + 512], packed_binary(part.astype("<u4"), size, 4), texts], ["doc_id", "tokens", "decoded"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, tokens binary, decoded string")
