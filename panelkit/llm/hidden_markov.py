"""A hidden Markov model over sequences of symbols: Baum-Welch counts and exact likelihoods, many sequences at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Steps between two rescalings of the forward probabilities; products of so many stay far from the smallest double.
RESCALED = 8


def by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to read joined sequences step by step: an order of their symbols, the sequences alive at each step, and the order of sequences.

    Sequences come longest first, so those alive at a step are always the first ones.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    sizes = lengths[longest_first]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = (np.repeat(starts, sizes) + step)[np.argsort(step, kind="stable")]
    return order, np.bincount(step), longest_first


@dataclass(frozen=True)
class HiddenMarkov:
    """``start[state]``, ``moves[state, next state]`` and ``shown[symbol, state]``: probabilities of the first state, the next one, and a symbol."""

    start: np.ndarray
    moves: np.ndarray
    shown: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each sequence over all paths of states, by the scaled forward recursion.

        ``symbols`` holds the sequences one after the other; none may be empty.
        """
        order, alive, longest_first = by_step(lengths)
        symbols, total = symbols[order], np.zeros(len(lengths))
        now, at = self.start * self.shown[symbols[: len(lengths)]], len(lengths)
        for step, n in enumerate(alive[1:].tolist(), 1):
            if n < len(now):
                total[n : len(now)] += np.log10(now[n:].sum(1))
                now = now[:n]
            now = (now @ self.moves) * self.shown[symbols[at : at + n]]
            at += n
            if step % RESCALED == 0:
                scale = now.sum(1)
                total[:n] += np.log10(scale)
                now /= scale[:, None]
        total[: len(now)] += np.log10(now.sum(1))
        out = np.empty(len(lengths))
        out[longest_first] = total
        return out

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One expectation step: how often each state is expected first, each move is made, and each symbol shown.

        Returns start counts, move counts, the distinct symbols and their
        counts in each state.
        """
        order, alive, _ = by_step(lengths)
        symbols = symbols[order]
        shown = self.shown[symbols]
        ends = np.cumsum(alive)
        ahead, scale = np.empty_like(shown), np.empty(len(shown))
        at = 0
        for n, end in zip(alive.tolist(), ends.tolist()):
            now = (self.start if at == 0 else ahead[at - before : at - before + n] @ self.moves) * shown[at:end]
            scale[at:end] = now.sum(1)
            ahead[at:end] = now / scale[at:end, None]
            before, at = n, end
        moved, back = np.zeros_like(self.moves), np.ones((alive[-1], len(self.start)))
        state = ahead  # becomes the probability of each state at each step
        for n, following, end in zip(alive[-2::-1].tolist(), alive[:0:-1].tolist(), ends[-2::-1].tolist()):
            seen = back * shown[end : end + following] / scale[end : end + following, None]
            moved += ahead[end - n : end - n + following].T @ seen
            state[end : end + following] *= back
            back = np.ones((n, len(self.start)))
            back[:following] = seen @ self.moves.T
        first = ahead[: len(lengths)] * back
        state[: len(lengths)] = first
        found, where = np.unique(symbols, return_inverse=True)
        counts = np.stack([np.bincount(where, state[:, s], len(found)) for s in range(len(self.start))], axis=1)
        return first.sum(0), moved * self.moves, found, counts

    def expected_pair_counts(self, first: np.ndarray, second: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One expectation step over pairs of neighbouring symbols and how often each occurs: start, move and symbol counts."""
        before = self.start * self.shown
        ahead, shown = np.ascontiguousarray((before @ self.moves).T), np.ascontiguousarray(self.shown.T)  # by state, as pairs are many
        weight = np.zeros(len(first))
        for a, b in zip(ahead, shown):
            weight += a[first] * b[second]
        weight = times / weight
        after = np.stack([np.bincount(first, b[second] * weight, len(before)) for b in shown], axis=1)
        later = np.stack([np.bincount(second, a[first] * weight, len(before)) for a in ahead], axis=1) * self.shown
        earlier = before * (after @ self.moves.T)
        return earlier.sum(0), before.T @ after * self.moves, earlier + later

    @staticmethod
    def from_counts(start: np.ndarray, moves: np.ndarray, shown: np.ndarray, usual: np.ndarray, prior: float) -> HiddenMarkov:
        """One maximisation step; ``prior`` pseudo-symbols per state follow the ``usual`` distribution, so none is impossible."""
        start, moves = start + 0.1, moves + 0.1
        shown = shown + prior * usual[:, None]
        return HiddenMarkov(start / start.sum(), moves / moves.sum(1, keepdims=True), shown / shown.sum(0))
