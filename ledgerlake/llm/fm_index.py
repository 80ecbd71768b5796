"""A bidirectional FM-index over delimited words, searched for many patterns at once.

The words stand in one circular text, each behind a delimiter. Every string in it
belongs to an interval of ranks among the sorted rotations of that text, and another
one among those of the reversed text. Both shrink together as the string grows to
either side.
"""

from __future__ import annotations

import numpy as np

#: Letters are bytes, so this many bits hold the code of one.
LETTER_BITS = 8


def sort_rotations(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of a circular text in sorted order. ``text`` must not repeat a part of itself."""
    n = len(text)
    rank = np.zeros(n, dtype=np.int64)
    width = 56 // LETTER_BITS
    for i in range(width):
        rank = (rank << LETTER_BITS) | np.roll(text, -i)
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.ones(n, dtype=np.int64)
        new[1:] = rank[order][1:] != rank[order][:-1]
        place = np.cumsum(new) - 1
        if place[-1] == n - 1:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = place
        rank = rank * n + np.roll(rank, -width)
        width *= 2


class Ranks:
    """How often each letter precedes the first ``i`` sorted rotations, by one bit per letter and rotation."""

    def __init__(self, text: np.ndarray, letters: int):
        self.order = sort_rotations(text)
        before = text[self.order - 1]
        at = np.arange(len(text))
        self._bits = np.zeros((len(text) // 64 + 1, letters), dtype=np.uint64)
        np.bitwise_or.at(self._bits, (at >> 6, before), np.uint64(1) << (at & 63).astype(np.uint64))
        self._sums = np.zeros(self._bits.shape, dtype=np.int64)
        np.cumsum(np.bitwise_count(self._bits[:-1]), axis=0, out=self._sums[1:])
        counts = np.bincount(text, minlength=letters)
        self._sums += np.cumsum(counts) - counts

    def all_letters(self, i: np.ndarray) -> np.ndarray:
        """For each ``i`` and letter: where the interval of rotations with that letter in front starts or ends."""
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self._sums[i >> 6] + np.bitwise_count(self._bits[i >> 6] & mask[:, None])

    def one_letter(self, i: np.ndarray, letter: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self._sums[i >> 6, letter] + np.bitwise_count(self._bits[i >> 6, letter] & mask)


class BidirectionalIndex:
    """Words, as bytes in sorted order without repeats, found by all but one of their letters."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"\0" + b"\0".join(words), dtype=np.uint8)
        self._letters = np.unique(data)
        text = np.searchsorted(self._letters, data)
        self._to_left = Ranks(text, len(self._letters))
        self._to_right = Ranks(text[::-1].copy(), len(self._letters))
        # The rotations that start with a delimiter come first, in the order of the word behind it.
        behind = len(text) - 1 - self._to_right.order[:len(words)]
        self._by_end = (np.cumsum(text == 0)[behind] - 2) % len(words)

    def _encode(self, patterns: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of all patterns, -1 for unknown ones, and the places of the delimiters around each pattern."""
        data = np.frombuffer(b"\0" + b"\0".join(patterns) + b"\0", dtype=np.uint8)
        code = np.minimum(np.searchsorted(self._letters, data), len(self._letters) - 1)
        return np.where(self._letters[code] == data, code, -1), np.flatnonzero(data == 0)

    def near(self, patterns: list[bytes], exact: np.ndarray, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, word) for words that differ by one letter from a pattern outside of its exact part.

        That part are the first ``exact`` letters, or the last ones ``from_end``. It is
        matched first, from the inside to the edge of the word; the search then turns
        and crosses the other part with one letter inserted, replaced or deleted.
        """
        if from_end:
            patterns = [p[::-1] for p in patterns]
        letters, edges = self._encode(patterns)
        edge, across = (self._to_right, self._to_left) if from_end else (self._to_left, self._to_right)
        found = self._cross(letters, edges, exact, across, *self._match(letters, edges, exact, edge))
        return found[0], found[1] if from_end else self._by_end[found[1]]

    def _match(self, letters: np.ndarray, edges: np.ndarray, exact: np.ndarray, edge: Ranks) -> tuple[np.ndarray, ...]:
        """Patterns whose exact part some word has at its edge, with the interval to go on from to the other side."""
        who = np.arange(len(exact))
        low, far, size = np.zeros_like(who), np.zeros_like(who), np.full_like(who, len(edge.order))
        for step in range(int(exact.max(initial=-1)) + 1):
            moving = np.flatnonzero(exact[who] >= step)
            letter = letters[edges[who[moving]] + exact[who[moving]] - step]
            below = edge.all_letters(low[moving])
            counts = edge.all_letters(low[moving] + size[moving]) - below
            counts[letter < 0] = 0
            row = np.arange(len(moving))
            far[moving] += (np.cumsum(counts, axis=1) - counts)[row, letter]
            low[moving], size[moving] = below[row, letter], counts[row, letter]
            kept = size > 0
            who, low, far, size = who[kept], low[kept], far[kept], size[kept]
        return who, far, far + size

    @staticmethod
    def _cross(letters: np.ndarray, edges: np.ndarray, exact: np.ndarray, across: Ranks, who: np.ndarray,
               low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, rank of the word) for all ways to the other edge with one change."""
        at, end = edges[who] + exact[who] + 1, edges[1:]
        changed = [np.zeros(0, dtype=np.int64)] * 4
        found = []
        while len(who) or len(changed[0]):
            letter, inside = letters[at], at < end[who]
            below, above = across.all_letters(low), across.all_letters(high)
            other = above > below
            other[:, 0] = False
            other[np.flatnonzero(letter >= 0), letter[letter >= 0]] = False
            row, new = np.nonzero(other)
            inserted = who[row], below[row, new], above[row, new], at[row]
            replaced = [x[inside[row]] for x in (*inserted[:3], at[row] + 1)]
            # Of equal letters in a row, the last one is deleted.
            gone = np.flatnonzero(inside)
            gone = gone[letters[at[gone] + 1] != letter[gone]]
            deleted = who[gone], low[gone], high[gone], at[gone] + 1
            changed = [np.concatenate(x) for x in zip(changed, inserted, replaced, deleted, strict=True)]

            row = np.flatnonzero(inside & (letter >= 0))
            row = row[above[row, letter[row]] > below[row, letter[row]]]
            who, low, high, at = who[row], below[row, letter[row]], above[row, letter[row]], at[row] + 1

            known = letters[changed[3]] >= 0
            owner, start, stop, place = (x[known] for x in changed)
            start, stop = across.one_letter(start, letters[place]), across.one_letter(stop, letters[place])
            ended = place == end[owner]
            found.append((owner[ended & (stop > start)], start[ended & (stop > start)]))
            going = ~ended & (stop > start)
            changed = [owner[going], start[going], stop[going], place[going] + 1]
        return tuple(np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in zip(*found)) if found else (who, low)
