"""A bidirectional FM-index over a list of words, searched with one error allowed.

The words stand in one text, each between delimiters.  Sorting all suffixes of the
text puts those that begin with the same pattern side by side, so a pattern is a
range of ranks, and counts over the letters before the suffixes give the range of the
pattern with one more letter in front.  The same over the reversed text adds a letter
at the back.  Both ranges are kept in step, so a pattern can grow at either end.

A word one error away from another holds one half of it unchanged.  Searches
therefore match a half exactly, from the middle outwards to its end, and then grow
the pattern across the other half, where one letter may differ.

All searches run side by side, in numpy.
"""

from __future__ import annotations

import numpy as np

#: Ranks between two stored counts.
STEP = 16
#: Words searched side by side.
CHUNK = 4000
_END, _DELIMITER = 0, 1


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Beginnings of all suffixes in sorted order; the last symbol is smaller than all others."""
    rank, width = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-width] = rank[width:]
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        step = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = step
        if step[-1] == len(text) - 1:
            return order
        width *= 2


class _Counts:
    """How many symbols below a given one stand before a place of a text."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        blocks = -(-(len(symbols) + 1) // STEP)
        self.symbols = np.full(blocks * STEP, kinds, np.int32)
        self.symbols[:len(symbols)] = symbols
        each = np.zeros((blocks, kinds + 2), np.int32)
        np.add.at(each, (np.arange(len(symbols)) // STEP, symbols + 1), 1)
        self.before = np.cumsum(np.cumsum(each, 1), 0, dtype=np.int32)
        self.before = np.concatenate([np.zeros((1, kinds + 2), np.int32), self.before[:-1]])
        self.symbols = self.symbols.reshape(blocks, STEP)

    def __call__(self, symbol: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols before ``place`` that are smaller than ``symbol``, and those that are equal to it."""
        block, rest = np.divmod(place, STEP)
        part = self.symbols[block]
        inside = np.arange(STEP) < rest[:, None]
        less, same = self.before[block, symbol], self.before[block, symbol + 1]
        return (less + ((part < symbol[:, None]) & inside).sum(1),
                same - less + ((part == symbol[:, None]) & inside).sum(1))


    def all(self, place: np.ndarray) -> np.ndarray:
        """For each place, the symbols before it that are smaller than symbol 0, 1 and so on."""
        block, rest = np.divmod(place, STEP)
        kinds = self.before.shape[1]
        row, column = np.nonzero(np.arange(STEP) < rest[:, None])
        inside = np.bincount(row * kinds + self.symbols[block[row], column] + 1, minlength=len(place) * kinds)
        return self.before[block] + np.cumsum(inside.reshape(-1, kinds), 1)


class WordIndex:
    """Both directions of the index over ``words``, a list of different non-empty words."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        letters = np.frombuffer("\n".join(["", *self.words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(letters, return_inverse=True)  # the line feed comes first
        text = np.append(text + _DELIMITER, _END)
        self.kinds = len(self.alphabet) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.kinds))])
        self.order = _suffix_order(text)
        back = np.append(text[-2::-1], _END)
        self.counts = [_Counts(t[o - 1], self.kinds) for t, o in ((text, self.order), (back, _suffix_order(back)))]
        self.starts = np.flatnonzero(text == _DELIMITER)

    def grow(self, side: int, symbol: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Ranges of patterns with ``symbol`` added in front (``side`` 0) or at the back (1).

        ``ranges`` has a row per pattern: its first rank in the text, that of the
        reversed pattern in the reversed text, and its number of occurrences.
        """
        less, same = self.counts[side](symbol, ranges[:, side])
        less_to, same_to = self.counts[side](symbol, ranges[:, side] + ranges[:, 2])
        out = np.empty_like(ranges)
        out[:, side] = self.smaller[symbol] + same
        out[:, 1 - side] = ranges[:, 1 - side] + less_to - less
        out[:, 2] = same_to - same
        return out

    def letters(self, side: int, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pattern, letter, range) for every letter that stands before (or after) a pattern somewhere, see :meth:`grow`."""
        less, less_to = self.counts[side].all(ranges[:, side]), self.counts[side].all(ranges[:, side] + ranges[:, 2])
        same = np.diff(less, axis=1)
        size = np.diff(less_to, axis=1) - same
        pattern, letter = np.nonzero(size[:, _DELIMITER + 1:])
        letter += _DELIMITER + 1
        out = np.empty((len(pattern), 3), np.int64)
        out[:, side] = self.smaller[letter] + same[pattern, letter]
        out[:, 1 - side] = ranges[pattern, 1 - side] + less_to[pattern, letter] - less[pattern, letter]
        out[:, 2] = size[pattern, letter]
        return pattern, letter, out

    def neighbours(self, queries: list[str], half: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words that differ from a query by one letter inserted, deleted or replaced.

        The first half of the query must stand unchanged at the word's beginning
        (``half`` 0), or the second at its end (1).  The first is the shorter one.
        Words are numbered as in ``self.words``; no pair comes twice.
        """
        found = [self._neighbours(queries[a:a + CHUNK], half, a) for a in range(0, len(queries), CHUNK)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _neighbours(self, queries: list[str], half: int, number: int) -> tuple[np.ndarray, np.ndarray]:
        # A search from the second half reads the query backwards and grows at the other ends.
        outwards, inwards = half, 1 - half
        lengths = np.array([len(q) for q in queries])
        kept = lengths // 2 if half == 0 else lengths - lengths // 2
        raw = np.frombuffer("".join(q[::-1] if half else q for q in queries).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, raw), len(self.alphabet) - 1)
        # A letter that no word holds gets a number of its own, which matches nothing.
        letters = np.append(np.where(self.alphabet[place] == raw, place + _DELIMITER, self.kinds), _DELIMITER)
        first = np.cumsum(lengths) - lengths

        def symbol(query: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(at < lengths[query], letters[np.minimum(first[query] + at, len(letters) - 1)], _DELIMITER)

        def grown(side: int, symbols: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            known = np.flatnonzero(symbols < self.kinds)
            ranges = self.grow(side, symbols[known], ranges[known])
            some = ranges[:, 2] > 0
            return known[some], ranges[some]

        query = np.arange(len(queries))
        ranges = np.tile(np.array([0, 0, len(self.order)]), (len(queries), 1))
        ready = []
        for k in range(int(kept.max()) + 1):
            at = kept[query] - 1 - k
            which, ranges = grown(outwards, np.where(at >= 0, symbol(query, np.maximum(at, 0)), _DELIMITER), ranges)
            query, done = query[which], at[which] < 0
            ready.append((query[done], ranges[done]))
            query, ranges = query[~done], ranges[~done]
        query, ranges = (np.concatenate(column) for column in zip(*ready))

        at, wrong = kept[query], []
        while len(query):
            own, left = symbol(query, at), at < lengths[query]
            # The query's letter is too many.  In a run of one letter only the last counts, and in front of it none is added.
            extra = np.flatnonzero(left & (own != symbol(query, at + 1)))
            wrong.append((query[extra], at[extra] + 1, ranges[extra]))
            pairs, other, more = self.letters(inwards, ranges)
            differ = other != own[pairs]
            pairs, more = pairs[differ], more[differ]
            wrong.append((query[pairs], at[pairs], more))  # one letter was missing
            replaced = left[pairs]
            wrong.append((query[pairs][replaced], at[pairs][replaced] + 1, more[replaced]))
            which, ranges = grown(inwards, own[left], ranges[left])
            query, at = query[left][which], at[left][which] + 1

        if not wrong:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, at, ranges = (np.concatenate(column) for column in zip(*wrong))
        results = []
        while len(query):
            which, ranges = grown(inwards, symbol(query, at), ranges)
            query, at = query[which], at[which]
            whole = at == lengths[query]
            results.append((query[whole], ranges[whole, 0]))
            query, at, ranges = query[~whole], at[~whole] + 1, ranges[~whole]
        query, rank = (np.concatenate(column) for column in zip(*results)) if results else (query, query)
        return query + number, np.searchsorted(self.starts, self.order[rank])
