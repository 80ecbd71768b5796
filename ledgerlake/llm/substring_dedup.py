"""Substring deduplication with prefix-partitioned suffix trees over words.

Every word starts a suffix. Suffixes are split into memory-sized groups by their
first words: one word where few suffixes start with it, two or three where many do.
The subtree of a group is kept down to the depth of a window, where each node is
named by a hash of the words on its path. A node at that depth with suffixes of more
than one document is a repeat; consecutive ones chain up to a maximal repeat, which
is removed from all documents but the one with the smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import KEY_BYTES, NO_ID, each_batch, long_keys, pack_batches, short_keys, unpack, with_replies
from ledgerlake.llm.common import stored
from ledgerlake.llm.hashing import RunHashes, find_words

#: Suffixes in a group, about.
GROUP_SUFFIXES = 2_000_000
#: Longest prefix in words, and counters for the prefixes of each length.
PREFIX_WORDS, SLOTS = 3, 4096


class Suffixes:
    """The suffixes of a batch that are at least a window long."""

    def __init__(self, batch, window: int):
        self.doc_ids, self.bounds, self.text = unpack(batch)
        self.start, self.end, self.document, words = find_words(self.text, self.bounds)
        hashes = RunHashes(words)
        n = max(0, len(words) - window + 1)
        self.at = np.flatnonzero(self.document[:n] == self.document[len(words) - n:])
        self.key = hashes.of_length(window)[self.at]
        self.owner = self.doc_ids[self.document[self.at]]
        self.prefixes = [hashes.of(self.at, self.at + k) for k in range(1, min(PREFIX_WORDS, window) + 1)]

    def slots(self, k: int) -> np.ndarray:
        """Counter of each suffix's prefix of k + 1 words."""
        return k * SLOTS + (self.prefixes[k] % np.uint64(SLOTS)).astype(np.int64)

    def nodes(self, counts: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per group: the deepest nodes of its subtree and the smallest doc_id at each."""
        limit = counts[:SLOTS].sum() / (4 * groups)
        prefix = self.prefixes[-1].copy()
        for k in reversed(range(len(self.prefixes) - 1)):
            rare = counts[self.slots(k)] <= limit
            prefix[rare] = self.prefixes[k][rare]
        group = (prefix % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((self.owner, self.key))
        new = np.ones(len(order), dtype=bool)
        new[1:] = self.key[order][1:] != self.key[order][:-1]
        nodes = order[new]
        nodes = nodes[np.lexsort((self.owner[nodes], group[nodes]))]
        cuts = np.flatnonzero(np.diff(group[nodes])) + 1
        for part in np.split(nodes, cuts):
            if len(part):
                yield int(group[part[0]]), self.key[part], self.owner[part]


def _count_prefixes(batches: DataFrame, window: int) -> np.ndarray:
    """How many suffixes start with the prefixes of each counter."""

    def count(batch) -> Iterator[pd.DataFrame]:
        found = Suffixes(batch, window)
        n = np.zeros(PREFIX_WORDS * SLOTS, dtype=np.int64)
        for k in range(len(found.prefixes)):
            n += np.bincount(found.slots(k), minlength=len(n))
        slots = np.flatnonzero(n)
        yield pd.DataFrame({"slot": slots, "n": n[slots]})

    counts = np.zeros(PREFIX_WORDS * SLOTS, dtype=np.int64)
    for r in each_batch(batches, count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[r.slot] = r.n
    return counts


def _repeats(frame: pd.DataFrame) -> pd.DataFrame:
    """For every node of every batch: whether another batch has it in an earlier document."""
    sizes = [len(k) // KEY_BYTES for k in frame["keys"]]
    key = long_keys(b"".join(frame["keys"]))
    owner = np.concatenate([np.repeat(np.asarray(d), np.asarray(c))
                            for d, c in zip(frame["owners"], frame["counts"], strict=True)])
    order = np.lexsort((owner, key))
    new = np.ones(len(order), dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    smallest = owner[order][new][np.cumsum(new) - 1]
    earlier = np.zeros(len(order), dtype=bool)
    earlier[order] = owner[order] > smallest
    bits = [np.packbits(part).tobytes() for part in np.split(earlier, np.cumsum(sizes)[:-1])]
    return pd.DataFrame({"batch": frame["batch"], "group": frame["group"], "bits": bits})


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Removes every word in a run of ``window`` words that a document with a smaller doc_id has too.

    Returns doc_id, text (the kept words, joined by one space), n_words and
    n_removed for every row of ``documents``. Repeats are judged on the input, not on
    what is left; they may overlap and may be longer than a window. A NULL text has
    no words; a NULL doc_id counts as the smallest; rows with the same doc_id do not
    remove each other's words; texts below a window stay whole. Other columns are
    ignored.
    """
    batches = pack_batches(documents)
    counts = _count_prefixes(batches, window)
    groups = int(counts[:SLOTS].sum() // GROUP_SUFFIXES) + 1

    def send(batch) -> Iterator[pd.DataFrame]:
        rows = []
        for group, key, owner in Suffixes(batch, window).nodes(counts, groups):
            owners, n = np.unique(owner, return_counts=True)
            rows.append((group, batch.batch, short_keys(key), owners, n))
        yield pd.DataFrame(rows, columns=["group", "batch", "keys", "owners", "counts"])

    def remove(batch) -> Iterator[pd.DataFrame]:
        found = Suffixes(batch, window)
        bits = {r["group"]: r["bits"] for r in (batch.replies if batch.replies is not None else ())}
        keys, owners, earlier = [], [], []
        for group, key, owner in found.nodes(counts, groups):
            keys.append(key)
            owners.append(owner)
            earlier.append(np.unpackbits(np.frombuffer(bits[group], dtype=np.uint8), count=len(key)).astype(bool))
        hit = np.zeros(len(found.start) + 1, dtype=np.int64)
        if keys:
            keys, owners, earlier = map(np.concatenate, (keys, owners, earlier))
            order = np.argsort(keys)
            node = order[np.searchsorted(keys, found.key, sorter=order)]
            repeated = found.at[earlier[node] | (found.owner > owners[node])]
            np.add.at(hit, repeated, 1)
            np.add.at(hit, repeated + window, -1)
        kept = np.cumsum(hit)[:-1] == 0
        n = len(found.doc_ids)
        n_words = np.bincount(found.document, minlength=n)
        n_kept = np.bincount(found.document[kept], minlength=n)
        spans = list(zip(found.start[kept].tolist(), found.end[kept].tolist(), strict=True))
        at, texts = 0, []
        for count in n_kept.tolist():
            texts.append(b" ".join([found.text[a:b] for a, b in spans[at:at + count]]).decode())
            at += count
        yield pd.DataFrame({"doc_id": found.doc_ids, "text": texts, "n_words": n_words,
                            "n_removed": n_words - n_kept})

    sent = each_batch(batches, send, "group int, batch long, keys binary, owners array<long>, counts array<long>")
    replies = stored(sent.groupBy("group").applyInPandas(_repeats, "batch long, group int, bits binary"),
                     "repeated-nodes")
    cleaned = each_batch(with_replies(batches, replies, ["group", "bits"]), remove,
                         "doc_id long, text string, n_words long, n_removed long")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))
