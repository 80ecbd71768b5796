import random

import numpy as np

from ledgerlake.llm.suffix_array import common_prefixes, suffix_array


def test_order_and_common_prefixes_equal_brute_force():
    rng = random.Random(9)
    for trial in range(400):
        letters = b"ab" if trial % 3 else bytes(range(1, 256))
        data = bytes(rng.choice(letters) for _ in range(rng.randint(0, 60))) * rng.randint(1, 3)
        text = np.append(np.frombuffer(data, dtype=np.uint8).astype(np.int64) + 1, 0)
        order = suffix_array(text)
        want = sorted(range(len(data) + 1), key=lambda i: data[i:])
        assert order.tolist() == want
        before, shared = common_prefixes(np.frombuffer(data, dtype=np.uint8), order)
        for a, b in zip(want, want[1:], strict=False):
            n = 0
            while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
                n += 1
            assert (before[b], shared[b]) == (a, n)
