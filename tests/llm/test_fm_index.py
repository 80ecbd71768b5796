import random

import numpy as np
import pytest

from ledgerlake.llm.fm_index import BidirectionalIndex, sort_rotations


def differ_by_one(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("letters", [b"ab", b"abcde\xe9\xff"])
def test_finds_every_near_word_once(letters):
    rng = random.Random(len(letters))
    words = sorted({bytes(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(250)})
    patterns = words + [b"zz", b"abzab", b"azbza", b"ababababab"]
    index = BidirectionalIndex(words)
    for from_end in (False, True):
        exact = np.array([(len(p) + from_end) // 2 for p in patterns])
        got = sorted((patterns[p], words[w]) for p, w in zip(*index.near(patterns, exact, from_end), strict=True))
        part = (lambda w, n: w[len(w) - n:] if n else b"") if from_end else (lambda w, n: w[:n])
        want = sorted((p, w) for p, n in zip(patterns, exact, strict=True) for w in words
                      if differ_by_one(p, w) and part(w, n) == part(p, n) and len(w) >= n)
        assert got == want


def test_one_word_and_no_patterns():
    index = BidirectionalIndex([b"aaaa"])
    assert [x.tolist() for x in index.near([b"aaa", b"aaaa", b"aaaaa"], np.array([1, 2, 2]), False)] == [[0, 2], [0, 0]]
    assert len(index.near([], np.array([], dtype=np.int64), True)[0]) == 0


def test_rotations_are_sorted():
    text = np.array([0, 1, 1, 1, 1, 1, 1, 1, 1, 2] * 3 + [0, 2])
    rotations = sorted(range(len(text)), key=lambda i: np.roll(text, -i).tolist())
    assert sort_rotations(text).tolist() == rotations
