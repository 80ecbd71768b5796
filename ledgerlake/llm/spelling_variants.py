"""Groups spelling variants: each word with the far more frequent word one letter away.

A word that differs from another by one letter has the first or the second half in
common with it. So the vocabulary is indexed twice, in shards of words that stand
together by their beginnings, and by their ends. A word is searched only in the shards
whose words can have its half: that half is matched exactly, and the search goes on
across the other half with one change.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.llm.fm_index import BidirectionalIndex

#: Words in the index of a shard, about, and words searched at once.
SHARD_WORDS, SEARCHED = 20_000, 10_000
#: Different words that a task holds before it hands on their counts.
WORDS_HELD = 500_000
#: Longest part of a word that shards are told apart by.
BOUND_LETTERS = 64
#: A word on its way to a shard.
SENT = pa.schema([("by_end", pa.bool_()), ("shard", pa.int32()), ("home", pa.bool_()), ("word", pa.string()),
                  ("n", pa.int64())])
#: Letters of the Latin-1 character set, A-Z in lower case; all others become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 192 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters, in the Latin-1 character set."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """word and n, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= min_letters}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(words_of(text))
                if len(found) > WORDS_HELD:
                    yield counted()
        yield counted()

    return (documents.select(F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _bounds(words: DataFrame, by_end: bool, shards: int) -> list[str]:
    """First key of every shard: short strings, one for each ``SHARD_WORDS`` words."""
    key = words.select((F.reverse("word") if by_end else F.col("word")).alias("key"))
    firsts = (key.repartitionByRange(shards, "key").groupBy(F.spark_partition_id())
              .agg(F.substring(F.min("key"), 1, BOUND_LETTERS).alias("key")))
    return ["", *sorted({r.key for r in firsts.collect()})[1:]]


def _to_shards(words: DataFrame, bounds: dict[bool, list[str]]) -> DataFrame:
    """Every word once for each shard that it is searched in; ``home`` where it is indexed."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for by_end, firsts in bounds.items():
                    key = word[::-1] if by_end else word
                    half = key[:(len(key) + by_end) // 2]
                    home = bisect_right(firsts, key) - 1
                    for shard in range(bisect_right(firsts, half) - 1, bisect_right(firsts, half + "\U0010FFFF")):
                        rows.append((by_end, shard, shard == home, word, n))
            columns = zip(*rows, strict=True) if rows else [()] * len(SENT)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SENT, strict=True)], schema=SENT)

    return words.mapInArrow(send, "by_end boolean, shard int, home boolean, word string, n long")


def _search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """For each word of a shard: how many words are near there, and the most frequent of them."""
    by_end = bool(key[0])
    frame = frame.sort_values("word", ignore_index=True)
    words = np.array([w.encode("latin-1") for w in frame["word"]], dtype=object)
    home, n = np.flatnonzero(frame["home"]), frame["n"].to_numpy()
    near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), -1)
    if len(home):
        index = BidirectionalIndex(list(words[home]))
        for start in range(0, len(words), SEARCHED):
            part = words[start:start + SEARCHED]
            exact = np.array([(len(w) + by_end) // 2 for w in part])
            who, found = index.near(list(part), exact, by_end)
            who, found = who + start, home[found]
            if by_end:  # those with the first half in common too are found by their beginnings
                new = np.array([not words[f].startswith(words[w][:len(words[w]) // 2]) for w, f in zip(who, found, strict=True)], dtype=bool)
                who, found = who[new], found[new]
            order = np.lexsort((found, -n[found], who))
            who, found = who[order], found[order]
            first = np.flatnonzero(np.diff(who, prepend=-1))
            np.add.at(near, who, 1)
            best[who[first]] = found[first]
    return pd.DataFrame({"word": frame["word"], "n": n, "n_near": near,
                         "form": np.where(best >= 0, frame["word"].to_numpy()[best], None),
                         "form_n": pd.array(np.where(best >= 0, n[best], 0), dtype="Int64").copy()})


def _roots(links: DataFrame) -> DataFrame:
    """word and root, the end of its chain of forms. Each round doubles how far a word sees."""
    while True:
        links = stored(links, "word-forms")
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(ahead, "root")
        if longer.isEmpty():
            return links
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts with the form that each is most likely a variant of.

    Words are runs of ASCII letters, in lower case, and of the characters U+00C0 to
    U+00FF, with at least ``min_letters`` letters and ``min_count`` occurrences. Two are
    near if one inserted, deleted or replaced letter turns one into the other. Returns
    word, n (its occurrences), n_near (words near it), form (the most frequent near word,
    the first in order of code points among equals, if it occurs at least ``times`` as
    often), form_n (its occurrences) and root (the end of the chain of forms; the word
    itself without a form).

    A NULL or empty text has no words; repeated rows all count; other columns are
    ignored; no rows give no rows. ``times`` has to be above 1, so that chains end.
    """
    words = stored(count_words(documents, min_letters, min_count), "vocabulary")
    shards = words.count() // SHARD_WORDS + 1
    sent = _to_shards(words, {by_end: _bounds(words, by_end, shards) for by_end in (False, True)})
    found = sent.groupBy("by_end", "shard").applyInPandas(_search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = (found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .withColumn("best", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
    near = stored(near, "near-words")
    roots = _roots(near.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (near.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
