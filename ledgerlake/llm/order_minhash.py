"""Order MinHash fingerprints of texts, sensitive to edit distance.

A text is read as overlapping k-mers of words. A k-mer that occurs again gets the
next occurrence number, so repetition counts. The numbered k-mers are hashed into
bins; each bin keeps its two smallest and hashes them in text order. A k-mer that is
alone in its bin, as most are in short texts, is paired with the next one in hash
order. Moving, inserting or deleting a passage therefore changes the bins whose
pairs it touches.

All of it is Spark expressions over arrays: no row leaves the JVM and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.common import let

#: Words in a k-mer.
K = 2
#: Low bits of a packed value hold a k-mer's place in the text, the rest its hash.
PLACE_BITS = 31
#: The top bits of a hash name its bin.
BIN_BITS = 6


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return F.shiftleft(_hash_part(hashed), PLACE_BITS).bitwiseOR(place.cast("long"))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def _kmers(words: Column) -> Column:
    """(hash, place) of every k-mer; fewer than k words are one k-mer."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0))),
                       lambda i: _pack(F.xxhash64(*(F.get(words, i + j) for j in range(K))), i))


def _numbered(ordered: Column) -> Column:
    """The k-mers, sorted by hash, hashed anew with their occurrence number."""
    last = F.size(ordered) - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (
        _hash_part(F.get(ordered, i)) != _hash_part(F.get(ordered, i - 1))))

    def runs(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda at, r: F.transform(
            F.slice(ordered, at + 1, F.coalesce(F.get(starts, r + 1), last + 1) - at),
            lambda x, n: _pack(F.xxhash64(_hash_part(x), n), x.bitwiseAND(F.lit(2 ** PLACE_BITS - 1))))))

    return let(starts, runs)


def _bin_minima(ordered: Column) -> Column:
    """Per bin, a hash of its smallest k-mer and the next one in text order, below the bin's number.

    After the last k-mer comes the first again; the only k-mer of a text stands alone.
    """
    place = F.lit(2 ** PLACE_BITS - 1)

    def tuple_hash(x: Column, i: Column) -> Column:
        second = F.when(F.size(ordered) > 1, F.coalesce(F.get(ordered, i + 1), F.get(ordered, F.lit(0))))
        swapped = second.bitwiseAND(place) < x.bitwiseAND(place)
        both = F.when(swapped, F.xxhash64(_hash_part(second), _hash_part(x))).otherwise(
            F.xxhash64(_hash_part(x), _hash_part(second)))
        return F.when((i == 0) | (_bin(F.get(ordered, i - 1)) != _bin(x)),
                      F.shiftleft(_bin(x), 64 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(both, BIN_BITS)))

    return F.array_compact(F.transform(ordered, tuple_hash))


def fingerprint(text: Column) -> Column:
    """Up to 64 longs, ordered by bin; equal texts have equal fingerprints.

    Words are parted by single spaces. A NULL or empty text has the fingerprint of
    one empty word. Time is in proportion to length, up to sorting.
    """
    words = F.split(F.coalesce(text, F.lit("")), " ")
    return let(words, lambda w: let(F.sort_array(_kmers(w)), lambda kmers: let(
        F.sort_array(_numbered(kmers)), _bin_minima)))


def likeness(a: Column, b: Column) -> Column:
    """Share of bins, of those that either text fills, whose minima agree (0 to 1)."""
    bins = F.array_union(F.transform(a, _bin), F.transform(b, _bin))
    return F.size(F.array_intersect(a, b)) / F.size(bins)


def as_text(value: Column) -> Column:
    """The fingerprint as a hexadecimal string."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.hex(x), 16, "0")), "")
