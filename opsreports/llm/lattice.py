"""The probability of words under a subword vocabulary, summed over all ways to split them."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

from opsreports.llm.words import Words, mix

#: Words of at most so many bytes are scored side by side; longer ones as a stream, so many bytes at a time.
SHORT, BLOCK = 64, 1 << 16
_STEPS = (6, 8, 10, 12, 16, 24, 40, SHORT + 1)
_FILTER = (1 << 22) - 1
_BYTE = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


class Vocabulary:
    """Pieces of a sentencepiece model as bytes; a blank begins every word.

    The last 257 entries are the 256 single bytes, which spell what no piece
    covers, and the end of a text.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        scores: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            usable = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
            if usable and piece.strip(" ") and " " not in piece[1:]:
                scores[piece.encode()] = model.get_score(i)
        scores.setdefault(b" ", min(scores.values()))
        self.n_pieces = len(scores)
        self.size, self.end = self.n_pieces + 257, self.n_pieces + 256
        self.longest = max(map(len, scores))
        prefixes: dict[int, int] = {}
        for number, piece in enumerate(scores):
            for k in range(1, len(piece) + 1):
                prefixes.setdefault(self._hash(piece[:k]), -1)
            prefixes[self._hash(piece)] = number
        self._keys = np.array(sorted(prefixes), np.uint64)
        self._piece = np.array([prefixes[k] for k in self._keys.tolist()], np.int64)
        self._known = np.zeros(_FILTER + 1, bool)
        self._known[(self._keys & np.uint64(_FILTER)).astype(np.int64)] = True
        # Scores of merges are ranks, 0 for the first: read as frequencies they follow Zipf's law.
        rank = np.append(-np.array(list(scores.values())), np.full(257, 4 * self.n_pieces))
        rank = np.minimum(np.maximum(rank, 0), 4 * self.n_pieces)
        weight = 1 / (rank + 10)
        self.given = np.log(weight / weight.sum())

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = np.zeros(1, np.uint64)
        for b in piece:
            h = mix(h + _BYTE[b])
        return int(h[0])

    def matches(self, text: np.ndarray, at: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, which, pieces) for all pieces in ``text`` that begin at one of the places ``at`` and stop by its end."""
        which, h = np.arange(len(at)), np.zeros(len(at), np.uint64)
        for k in range(self.longest):
            inside = at[which] + k < ends[which]
            which, h = which[inside], h[inside]
            h = mix(h + _BYTE[text[at[which] + k]])
            maybe = self._known[(h & np.uint64(_FILTER)).astype(np.int64)]
            which, h = which[maybe], h[maybe]
            place = np.minimum(np.searchsorted(self._keys, h), len(self._keys) - 1)
            known = self._keys[place] == h
            which, h, piece = which[known], h[known], self._piece[place[known]]
            if not len(which):
                break
            whole = piece >= 0
            if whole.any():
                yield k + 1, which[whole], piece[whole]

    def edges(self, letters: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, rows, pieces) for all pieces that occur in ``letters``, one word a row, ordered by ``from``."""
        out = []
        text, width = letters.ravel(), letters.shape[1]
        for i in range(width):
            rows = np.flatnonzero(lengths > i)
            out.append((i, i + 1, rows, self.n_pieces + letters[rows, i].astype(np.int64)))
            out += [(i, i + k, rows[which], piece)
                    for k, which, piece in self.matches(text, rows * width + i, rows * width + lengths[rows])]
        return out


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once per Python worker."""
    return Vocabulary(path)


class _Block:
    """The pieces that begin in one block of a stream of words, and the sums over segmentations up to each place.

    Where no piece spans a place, the segmentations on both sides are independent.
    Such cuts, every end of a word among them, divide the block into stretches that
    are summed side by side.  A block ends at its last cut.  Without a cut it goes
    on in the next block, which takes over the sums of as many places as the
    longest piece has bytes.
    """

    def __init__(self, vocab: Vocabulary, logs: np.ndarray, text: np.ndarray, bounds: np.ndarray, start: int,
                 carried: np.ndarray | None):
        at = np.arange(start, min(start + BLOCK, len(text)))
        ends = bounds[np.searchsorted(bounds, at, "right")]
        found = [(np.arange(len(at)), 1, vocab.n_pieces + text[at].astype(np.int64))]
        found += [(which, k, piece) for k, which, piece in vocab.matches(text, at, ends)]
        source = np.concatenate([f[0] for f in found])
        target = np.concatenate([f[0] + f[1] for f in found])
        piece = np.concatenate([f[2] for f in found])
        reach = np.zeros(len(at), np.int64)
        np.maximum.at(reach, source, target)
        if carried is not None:
            reach[0] = max(reach[0], np.flatnonzero(carried > -np.inf)[-1])
        self.cuts = np.flatnonzero(np.maximum.accumulate(reach) <= np.arange(1, len(at) + 1)) + 1
        self.size = int(self.cuts[-1]) if len(self.cuts) else len(at)
        begins = np.concatenate([[0], self.cuts])
        self.stretch = np.searchsorted(begins, source, "right") - 1
        # A cut ends one stretch and begins another: as a beginning it is the last place, whose sum is that of nothing.
        free = (source == begins[self.stretch]) & ((source > 0) | (carried is None))
        step = target - begins[self.stretch]
        order = np.argsort(step, kind="stable")
        order = order[source[order] < self.size]
        self.stretch, self.target, self.piece = self.stretch[order], target[order], piece[order]
        self.source = np.where(free, len(at) + vocab.longest + 1, source)[order]
        self.logs = logs[self.piece]
        steps = np.searchsorted(step[order], np.arange(1, step[order[-1]] + 2))
        self.steps = list(zip(steps[:-1].tolist(), steps[1:].tolist()))
        self.width = vocab.longest + 1
        self.forward = np.full(len(at) + self.width + 1, -np.inf)
        self.forward[-1] = 0
        if carried is not None:
            self.forward[:self.width] = carried
        for a, b in self.steps:
            np.logaddexp.at(self.forward, self.target[a:b], self.forward[self.source[a:b]] + self.logs[a:b])

    def carry(self) -> np.ndarray | None:
        return None if len(self.cuts) else self.forward[self.size:self.size + self.width].copy()

    def uses(self, totals: np.ndarray, times: np.ndarray, after: np.ndarray | None, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Expected uses of all ``n`` pieces, and the backward sums of the first places for the block before.

        ``totals`` and ``times`` are the sum and the number of occurrences of each
        stretch, ``after`` the backward sums of the places after the block.
        """
        backward = np.full(len(self.forward), -np.inf)
        backward[self.cuts] = 0
        if after is not None:
            backward[self.size:self.size + self.width] = after
        for a, b in reversed(self.steps):
            np.logaddexp.at(backward, self.source[a:b], backward[self.target[a:b]] + self.logs[a:b])
        share = np.exp(self.forward[self.source] + self.logs + backward[self.target] - totals[self.stretch])
        return np.bincount(self.piece, weights=times[self.stretch] * share, minlength=n), backward[:self.width]


def _long_words(vocab: Vocabulary, logs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_probabilities` for words of any length, in memory for one block besides the words."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    text = np.full(bounds[-1], 0x20, np.uint8)
    for to, a, b in zip(bounds.tolist(), starts.tolist(), ends.tolist()):
        text[to + 1:to + 1 + b - a] = data[a:b]
    out, uses = np.zeros(len(starts)), np.zeros(vocab.size)
    start, carried, before = 0, None, []
    while start < len(text):
        block = _Block(vocab, logs, text, bounds, start, carried)
        if len(block.cuts):
            word = np.searchsorted(bounds, start + block.cuts, "left") - 1
            totals = block.forward[block.cuts]
            np.add.at(out, word, totals)
            if counts is not None:
                found, after = block.uses(totals, counts[word], None, vocab.size)
                uses += found
                while before:
                    earlier = _Block(vocab, logs, text, bounds, *before.pop())
                    found, after = earlier.uses(totals[:1], counts[word[:1]], after, vocab.size)
                    uses += found
        elif counts is not None:
            before.append((start, carried))
        start, carried = start + block.size, block.carry()
    return out, uses


def word_probabilities(vocab: Vocabulary, logs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                       counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word of ``data``, from the log probabilities of all pieces.

    A forward recursion in log space adds up all segmentations.  With ``counts``,
    how often each word occurs, a backward one gives the expected number of
    uses of every piece as well.
    """
    size = ends - starts + 1
    out, uses = np.zeros(len(starts)), np.zeros(vocab.size)
    long = np.flatnonzero(size > _STEPS[-1])
    if len(long):
        out[long], uses = _long_words(vocab, logs, data, starts[long], ends[long], None if counts is None else counts[long])
    low = 0
    for high in _STEPS:
        rows = np.flatnonzero((size > low) & (size <= high))
        low = high
        if not len(rows):
            continue
        lengths = size[rows]
        at = np.minimum(starts[rows][:, None] + np.maximum(np.arange(high) - 1, 0), len(data) - 1)
        letters = data[at]
        letters[:, 0] = 0x20
        edges = vocab.edges(letters, lengths)
        forward = np.full((len(rows), high + 1), -np.inf)
        forward[:, 0] = 0
        for i, j, r, piece in edges:
            forward[r, j] = np.logaddexp(forward[r, j], forward[r, i] + logs[piece])
        total = forward[np.arange(len(rows)), lengths]
        out[rows] = total
        if counts is not None:
            backward = np.full((len(rows), high + 1), -np.inf)
            backward[np.arange(len(rows)), lengths] = 0
            times = counts[rows]
            for i, j, r, piece in reversed(edges):
                through = logs[piece] + backward[r, j]
                backward[r, i] = np.logaddexp(backward[r, i], through)
                uses += np.bincount(piece, weights=times[r] * np.exp(forward[r, i] + through - total[r]), minlength=vocab.size)
    return out, uses


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the index of the first word with each, and each word's place among them."""
    return np.unique(words.hashes, return_index=True, return_inverse=True)
