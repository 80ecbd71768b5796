"""Suffix arrays by induced sorting and permuted common prefixes, in whole-array steps.

A suffix is S if it is smaller than the one after it and L otherwise; an S suffix
behind an L suffix is leftmost-smaller. Sorting only those, from one to the next, and
inducing all others from them takes linear time. Each induction step handles all
suffixes of one first letter that are known so far.
"""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.hashing import RunHashes, mix


class _Induction:
    """The buckets of a text and the two scans that fill them."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.text, self.letters = text, int(text.max()) + 1
        differs = np.append(text[1:] != text[:-1], True)
        following = np.where(differs, np.arange(n), n)
        following = np.minimum.accumulate(following[::-1])[::-1]
        rises = np.append(text[:-1] < text[1:], True)
        self.is_s = rises[following]
        self.is_lms = np.zeros(n, dtype=bool)
        self.is_lms[1:] = self.is_s[1:] & ~self.is_s[:-1]
        counts = np.bincount(text, minlength=self.letters)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts

    def _by_letter(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes by first letter in their present order, their letters, places in a letter, and counts."""
        letter = self.text[found]
        order = np.argsort(letter, kind="stable")
        letter = letter[order]
        counts = np.bincount(letter, minlength=self.letters)
        place = np.arange(len(letter)) - (np.cumsum(counts) - counts)[letter]
        return found[order], letter, place, counts

    def _before(self, known: np.ndarray, of_s: bool) -> np.ndarray:
        """The suffixes one letter longer than the known ones, of the type that is filled in."""
        longer = known[known > 0] - 1
        return longer[self.is_s[longer] == of_s]

    def sort(self, lms: np.ndarray) -> np.ndarray:
        """All suffixes, induced from leftmost-smaller ones in the given order."""
        array = np.zeros(len(self.text), dtype=np.int64)
        found, letter, place, counts = self._by_letter(lms)
        seeds = self.ends - counts
        array[seeds[letter] + place] = found
        heads = self.starts.copy()
        for c in range(self.letters):
            at = self.starts[c]
            while True:
                upto = heads[c]
                known = array[at:upto] if at < upto else array[seeds[c]:self.ends[c]]
                found, letter, place, counts = self._by_letter(self._before(known, False))
                array[heads[letter] + place] = found
                heads += counts
                if at == upto:
                    break
                at = upto
        tails = self.ends.copy()
        tails[0] -= 1
        array[0] = len(self.text) - 1
        for c in reversed(range(self.letters)):
            at = self.ends[c]
            while True:
                downto = tails[c]
                known = array[downto:at] if downto < at else array[self.starts[c]:heads[c]]
                found, letter, place, counts = self._by_letter(self._before(known[::-1], True))
                array[tails[letter] - 1 - place] = found
                tails -= counts
                if at == downto:
                    break
                at = downto
        return array


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, which doubles the sorted length each round."""
    rank, step = names, 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key)
        new = np.append(False, np.diff(key[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == len(rank) - 1 or step >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in order; ``text`` ends with its only 0."""
    buckets = _Induction(text)
    lms = np.flatnonzero(buckets.is_lms)
    if len(lms) > 1:
        first = buckets.sort(lms)
        ordered = first[buckets.is_lms[first]]
        # A leftmost-smaller substring reaches to the start of the next one.
        until = np.full(len(text), len(text))
        until[lms[:-1]] = lms[1:] + 1
        hashes = RunHashes(mix(text.astype(np.uint64) + np.uint64(1))).of(ordered, until[ordered])
        names = np.zeros(len(text), dtype=np.int64)
        names[ordered] = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
        lms = lms[_ranked(names[lms])]
    return buckets.sort(lms)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position: the suffix before it in ``order``, and how many bytes they share.

    Where the letters before both suffixes agree, the value is one less than at the
    position before, so only the other positions are compared. ``data`` is the text
    as bytes; a last position that ``order`` may have beyond it shares nothing.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(16 + n - len(data), dtype=np.uint8)])
    eight = np.ndarray(shape=(n + 8,), dtype="<u8", buffer=padded, strides=(1,))
    inherits = np.zeros(n, dtype=bool)
    inherits[1:] = (before[1:] > 0) & (padded[:n - 1] == padded[before[1:] - 1])
    at = np.flatnonzero(~inherits)
    shared = np.zeros(n, dtype=np.int64)
    open_at = at[before[at] >= 0]
    length = 0
    while len(open_at):
        other = before[open_at] + length
        room = len(data) - np.maximum(open_at + length, other)
        open_at, other, room = (x[room > 0] for x in (open_at, other, room))
        differs = eight[open_at + length] ^ eight[other]
        same = np.where(differs == 0, 8, np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1)) // 8)
        shared[open_at] += np.minimum(same, room)
        open_at = open_at[(same == 8) & (room > 8)]
        length += 8
    source = np.maximum.accumulate(np.where(inherits, 0, np.arange(n)))
    return before, shared[source] - (np.arange(n) - source)
