import random
import struct

import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm.order_minhash import as_text, fingerprint, likeness

MASK = 2 ** 64 - 1


def hashed(*parts, seed=42):
    for p in parts:
        if p is not None:
            data = p if isinstance(p, bytes) else struct.pack("<q" if abs(p) >= 2 ** 31 or p < 0 else "<i", p)
            seed = xxhash.xxh64_intdigest(data, seed=seed)
    return seed


def longs(*parts):
    """Hash of 64-bit integers, whatever their size."""
    return hashed(*(struct.pack("<Q", p & MASK) for p in parts))


def signed_top(x):
    """The upper 33 bits as a signed number, as an arithmetic shift leaves them."""
    return (x >> 31) - (2 ** 33 if x >> 63 else 0)


def plain(text):
    """The same fingerprint, from sets and loops."""
    words = (text or "").split(" ")
    at = {}
    for i in range(max(len(words) - 2, 0) + 1):
        h = hashed(*(w.encode() for w in words[i:i + 2]))
        at.setdefault(signed_top(h), []).append(i)
    kmers = sorted((signed_top(hashed(struct.pack("<Q", h & MASK), struct.pack("<i", n))), i)
                   for h, places in at.items() for n, i in enumerate(places))
    found = []
    for b in sorted({v >> 27 for v, _ in kmers}):
        first = next(n for n, (v, _) in enumerate(kmers) if v >> 27 == b)
        kept = sorted({kmers[first], kmers[(first + 1) % len(kmers)]}, key=lambda k: k[1])
        found.append((b & 63) << 58 | longs(*(v for v, _ in kept)) >> 6)
    return "".join(f"{x:016X}" for x in found)


def test_equals_plain_loops(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "a b", "a a a a a a", "x " * 3000, "é ü  ß "]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(1, 400)))
              for _ in range(30)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = dict(df.select("i", as_text(fingerprint(F.col("text")))).collect())
    assert [got[i] for i in range(len(texts))] == [plain(t) for t in texts]


def test_likeness_falls_with_edits_and_with_order(spark):
    rng = random.Random(4)
    words = [str(rng.randint(0, 10 ** 6)) for _ in range(2000)]
    touched = words[:700] + ["new"] + words[701:]
    turned = words[1000:] + words[:1000]  # half of all pairs of k-mers change their order
    other = [str(rng.randint(0, 10 ** 6)) for _ in range(2000)]
    rows = [(" ".join(words), " ".join(b)) for b in (words, touched, turned, other)]
    same, edited, moved, foreign = (
        r[0] for r in spark.createDataFrame(rows, "a string, b string")
        .select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert same == 1 and edited > 0.85 and foreign == 0
    assert 0.3 < moved < 0.7


def test_swapped_halves_lower_the_likeness_of_texts_of_any_length(spark):
    rng = random.Random(6)
    rows = []
    for n in (40, 80, 300):
        for _ in range(40):
            words = [str(rng.randint(0, 10 ** 6)) for _ in range(n)]
            rows.append((n, " ".join(words), " ".join(words[n // 2:] + words[:n // 2])))
    mean = dict(spark.createDataFrame(rows, "n int, a string, b string").groupBy("n").agg(
        F.avg(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))).collect())
    assert all(0.4 < mean[n] < 0.56 for n in (40, 80, 300)), mean
