"""Removal of byte strings that occur more than once, with suffix arrays of shards.

A string can only occur twice if the smallest hash of the k-grams in it does. Each
text is therefore read as runs of windows that share their smallest k-gram, the
anchor. Equal runs are repeats as they stand. Different runs with one anchor may
still share windows: their bytes go to the shard of the anchor, where a suffix
array, built by induced sorting, puts equal windows side by side and permuted common
prefixes tell how long they agree.

An anchor with more different runs than a shard holds, as at the edges of a passage
that very many texts share, would make its shard grow with the corpus. The windows
around such a common anchor are compared by their hashes instead, spread over groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import (
    NO_ID, each_batch, grouped, long_keys, pack_batches, short_keys, text_keys, unpack, with_replies)
from ledgerlake.llm.common import stored, text_key, unused
from ledgerlake.llm.hashing import BYTE_VALUES, RunHashes
from ledgerlake.llm.suffix_array import common_prefixes, suffix_array

#: Bytes in a hashed k-gram.
K = 32
#: Window starts that are hashed at once.
BLOCK = 1 << 17
#: Runs that are compared in one group, and bytes in a shard, about.
GROUP_RUNS, SHARD_BYTES = 1_000_000, 2 << 20
#: Batches that a Python worker gets at once; each is a megabyte of text.
BATCHES_AT_ONCE = 8
#: One in so many different runs is looked at to find common anchors.
SAMPLED = 64
#: What a batch is told of a run: it occurs again; its bytes are wanted.
REPEATED, WANTED = 1, 2
#: Parts the runs in a shard; UTF-8 has no such byte.
SEPARATOR = 0xFF


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max)]).reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1:width - 1 + count])


def _positions(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive positions from each ``start``."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


class Runs:
    """The windows of a batch, in runs that share an anchor; those around ``common`` anchors are kept apart."""

    def __init__(self, batch, window: int, common: np.ndarray):
        self.doc_ids, self.bounds, self.text = unpack(batch)
        self.window = window
        self.data = np.frombuffer(self.text, dtype=np.uint8)
        found = [self._block(at) for at in range(0, max(0, len(self.data) - window + 1), BLOCK)]
        self.start, self.count, self.anchor, self.content = (
            map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, dtype=t) for t in "qqQQ"))
        often = np.isin(self.anchor, common)
        #: Where the windows around common anchors start.
        self.apart = _positions(self.start[often], self.count[often])
        self.start, self.count, self.anchor, self.content = (
            x[~often] for x in (self.start, self.count, self.anchor, self.content))
        order = np.lexsort((self.content, self.anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = ((self.anchor[order][1:] != self.anchor[order][:-1])
                   | (self.content[order][1:] != self.content[order][:-1]))
        #: One run for each different one, how often it occurs here, and which of them every run equals.
        self.different = order[new]
        self.times = np.diff(np.append(np.flatnonzero(new), len(order)))
        self.equals = np.empty(len(order), dtype=np.int64)
        self.equals[order] = np.cumsum(new) - 1

    def _block(self, at: int) -> tuple[np.ndarray, ...]:
        window = self.window
        data = self.data[at:at + BLOCK + window - 1]
        hashes = RunHashes(BYTE_VALUES[data])
        grams = hashes.of_length(K)
        place = np.uint64((1 << 21) - 1)
        smallest = sliding_minima((grams & ~place) | np.arange(len(grams), dtype=np.uint64), window - K + 1)
        begins = np.ones(len(smallest), dtype=bool)
        begins[1:] = smallest[1:] != smallest[:-1]
        edges = np.concatenate([self.bounds, self.bounds - window + 1]) - at
        begins[edges[(edges >= 0) & (edges < len(begins))]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(begins))
        document = np.searchsorted(self.bounds, start + at, side="right") - 1
        whole = start + at + window <= self.bounds[document + 1]
        start, end = start[whole], end[whole]
        return (start + at, end - start, grams[(smallest[start] & place).astype(np.int64)],
                hashes.of(start, end + window - 1))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different hashes of the windows kept apart, which of them each has, and how often each occurs."""
        hashes = [np.zeros(0, dtype=np.uint64)]
        cuts = np.searchsorted(self.apart, np.arange(0, len(self.data) + BLOCK, BLOCK))
        for i, (first, last) in enumerate(pairwise(cuts.tolist())):
            if first < last:
                data = self.data[i * BLOCK:(i + 1) * BLOCK + self.window - 1]
                hashes.append(RunHashes(BYTE_VALUES[data]).of_length(self.window)[self.apart[first:last] - i * BLOCK])
        return np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)

    def groups(self, groups: int) -> Iterator[tuple[int, np.ndarray]]:
        """The different runs by the group that compares them."""
        return grouped((self.anchor[self.different] % np.uint64(groups)).astype(np.int64))

    def told(self, replies, groups: int) -> np.ndarray:
        """What the groups replied on each different run."""
        codes = {r["group"]: r["codes"] for r in (replies if replies is not None else ())}
        told = np.zeros(len(self.different), dtype=np.uint8)
        for group, runs in self.groups(groups):
            told[runs] = np.frombuffer(codes[group], dtype=np.uint8)
        return told

    def shards(self, told: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
        """The runs whose bytes are wanted, by shard."""
        wanted = self.different[(told & WANTED) > 0]
        for shard, part in grouped((self.anchor[wanted] // np.uint64(7) % np.uint64(shards)).astype(np.int64)):
            yield shard, wanted[part]


def _compare_runs(frame: pd.DataFrame) -> pd.DataFrame:
    """Which runs occur again, and which have to be compared byte by byte."""
    anchor, content = (long_keys(b"".join(frame[c])) for c in ("anchors", "contents"))
    many = np.frombuffer(b"".join(frame["many"]), dtype=np.uint8)
    sizes = [len(m) for m in frame["many"]]
    sender = np.repeat(frame["batch"].to_numpy(), sizes)
    order = np.lexsort((sender, content, anchor))
    new_anchor, new_content = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)
    new_anchor[1:] = anchor[order][1:] != anchor[order][:-1]
    new_content[1:] = new_anchor[1:] | (content[order][1:] != content[order][:-1])
    of_anchor, of_content = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
    repeated = np.bincount(of_content, weights=1 + many[order])[of_content] > 1
    shared = np.bincount(of_anchor, weights=new_content)[of_anchor] > 1
    codes = np.empty(len(order), dtype=np.uint8)
    codes[order] = repeated * REPEATED + (shared & new_content) * WANTED
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"batch": frame["batch"], "group": frame["group"], "codes": [p.tobytes() for p in parts],
                         "wanted": [int(((p & WANTED) > 0).sum()) for p in parts]})


def _compare_windows(frame: pd.DataFrame) -> pd.DataFrame:
    """Which hashes of windows occur again."""
    hashes = np.frombuffer(b"".join(frame["hashes"]), dtype=np.uint64)
    many = np.frombuffer(b"".join(frame["many"]), dtype=np.uint8)
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    again = many[order] > 0
    again[1:] |= same
    again[:-1] |= same
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = again
    parts = np.split(repeated, np.cumsum([len(m) for m in frame["many"]])[:-1])
    return pd.DataFrame({"batch": frame["batch"], "shard": frame["shard"],
                         "bits": [np.packbits(p).tobytes() for p in parts]})


def _common_anchors(batches: DataFrame, window: int, most: int) -> tuple[np.ndarray, int]:
    """Anchors with more than about ``most`` different runs, and about how many windows are around them."""

    def sample(batch) -> Iterator[pd.DataFrame]:
        runs = Runs(batch, window, np.zeros(0, dtype=np.uint64))
        some = runs.different[runs.content[runs.different] % np.uint64(SAMPLED) == 0]
        yield pd.DataFrame({"anchor": runs.anchor[some].view(np.int64), "content": runs.content[some].view(np.int64),
                            "windows": runs.count[some]})

    found = (each_batch(batches, sample, "anchor long, content long, windows long")
             .groupBy("anchor", "content").agg(F.sum("windows").alias("windows"))
             .groupBy("anchor").agg(F.count("*").alias("runs"), F.sum("windows").alias("windows"))
             .filter(F.col("runs") * SAMPLED > most).collect())
    return np.array([r.anchor for r in found], dtype=np.int64).view(np.uint64), sum(r.windows for r in found) * SAMPLED


def repeated_windows(data: np.ndarray, window: int) -> np.ndarray:
    """Whether the string of ``window`` bytes at each position of ``data`` occurs again in it."""
    before, shared = common_prefixes(data, suffix_array(np.append(data.astype(np.int64) + 1, 0)))
    again = shared >= window
    again[before[again]] = True
    return again[:-1]


def remove_repeated_bytes(documents: DataFrame, window: int = 200) -> DataFrame:
    """Removes every byte in a string of ``window`` bytes that starts anywhere else too.

    Returns doc_id, kept (the remaining UTF-8 bytes), n_bytes, n_removed, n_spans
    (maximal removed stretches) and text_key (of the input) for every row of ``documents``. Matches lie within a
    document, may overlap, and are judged on the input; all copies go, repeated rows
    too. A NULL text counts as empty; shorter texts stay whole. Other columns are
    ignored.
    """
    batches = pack_batches(documents)
    total = batches.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    groups = int(total * 2 / (window - K) // GROUP_RUNS) + 1
    run_bytes = window + (window - K) // 2
    common, n_apart = _common_anchors(batches, window, SHARD_BYTES // run_bytes)
    window_groups = n_apart // GROUP_RUNS + 1

    def send(batch) -> Iterator[pd.DataFrame]:
        runs = Runs(batch, window, common)
        rows = [(group, batch.batch, short_keys(runs.anchor[runs.different[part]]),
                 short_keys(runs.content[runs.different[part]]), (runs.times[part] > 1).astype(np.uint8).tobytes())
                for group, part in runs.groups(groups)]
        yield pd.DataFrame(rows, columns=["group", "batch", "anchors", "contents", "many"])

    sent = each_batch(batches, send, "group int, batch long, anchors binary, contents binary, many binary")
    compared = stored(sent.groupBy("group").applyInPandas(
        _compare_runs, "batch long, group int, codes binary, wanted long"), "compared-runs", at_once=BATCHES_AT_ONCE)
    wanted = compared.agg(F.sum("wanted")).first()[0] or 0
    shards = int(wanted * run_bytes // SHARD_BYTES) + 1
    informed = with_replies(batches, compared, ["group", "codes"], "replies")

    def send_bytes(batch) -> Iterator[pd.DataFrame]:
        runs = Runs(batch, window, common)
        rows = []
        for shard, part in runs.shards(runs.told(batch.replies, groups), shards):
            start, size = runs.start[part], runs.count[part] + window - 1
            rows.append((shard, batch.batch, size, b"".join(
                [runs.text[a:a + n] for a, n in zip(start.tolist(), size.tolist(), strict=True)])))
        yield pd.DataFrame(rows, columns=["shard", "batch", "lengths", "bytes"])

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = [np.asarray(n) for n in frame["lengths"]]
        length = np.concatenate(lengths)
        text = np.frombuffer(b"".join(frame["bytes"]), dtype=np.uint8)
        again = repeated_windows(np.insert(text, np.cumsum(length), SEPARATOR), window)
        in_run = np.insert(np.ones(len(text), dtype=bool), np.cumsum(length), False)
        cuts = np.cumsum([n.sum() for n in lengths])[:-1]
        return pd.DataFrame({"batch": frame["batch"], "shard": frame["shard"],
                             "bits": [np.packbits(b).tobytes() for b in np.split(again[in_run], cuts)]})

    def send_windows(batch) -> Iterator[pd.DataFrame]:
        hashes, _, times = Runs(batch, window, common).windows()
        rows = [(shards + group, batch.batch, hashes[part].tobytes(), (times[part] > 1).astype(np.uint8).tobytes())
                for group, part in grouped((hashes % np.uint64(window_groups)).astype(np.int64))]
        yield pd.DataFrame(rows, columns=["shard", "batch", "hashes", "many"])

    found = (each_batch(informed, send_bytes, "shard int, batch long, lengths array<long>, bytes binary")
             .groupBy("shard").applyInPandas(search, "batch long, shard int, bits binary"))
    if len(common):
        # Their groups are numbered after the shards.
        found = found.unionByName(
            each_batch(batches, send_windows, "shard int, batch long, hashes binary, many binary")
            .groupBy("shard").applyInPandas(_compare_windows, "batch long, shard int, bits binary"))
    found = stored(found, "repeated-windows", at_once=BATCHES_AT_ONCE)

    def remove(batch) -> Iterator[pd.DataFrame]:
        runs = Runs(batch, window, common)
        told = runs.told(batch.replies, groups)
        n = len(runs.data)
        change = np.zeros(n + 1, dtype=np.int64)
        again = (told[runs.equals] & REPEATED) > 0
        np.add.at(change, runs.start[again], 1)
        np.add.at(change, runs.start[again] + runs.count[again] + window - 1, -1)
        bits = {r["shard"]: r["bits"] for r in (batch.found if batch.found is not None else ())}
        for shard, part in runs.shards(told, shards):
            size = runs.count[part] + window - 1
            own = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            hit = np.unpackbits(np.frombuffer(bits[shard], dtype=np.uint8), count=len(own)).astype(bool)
            hit &= own < np.repeat(runs.count[part], size)
            at = (np.repeat(runs.start[part], size) + own)[hit]
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
        hashes, which, _ = runs.windows()
        repeated = np.zeros(len(hashes), dtype=bool)
        for group, part in grouped((hashes % np.uint64(window_groups)).astype(np.int64)):
            repeated[part] = np.unpackbits(np.frombuffer(bits[shards + group], dtype=np.uint8), count=len(part))
        at = runs.apart[repeated[which]]
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = runs.bounds[:-1][runs.bounds[:-1] < n]
        opens[first] = gone[first]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[runs.bounds]) for x in (gone, opens))
        sizes = np.diff(runs.bounds)
        rest, at, kept = runs.data[~gone].tobytes(), 0, []
        for size in (sizes - removed).tolist():
            kept.append(rest[at:at + size])
            at += size
        yield pd.DataFrame({"doc_id": runs.doc_ids, "kept": kept, "n_bytes": sizes, "n_removed": removed,
                            "n_spans": spans, "text_key": text_keys(runs.text, runs.bounds)})

    cleaned = each_batch(with_replies(informed, found, ["shard", "bits"], "found"), remove,
                         "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, text_key binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))


def with_unique_text(documents: DataFrame, window: int = 200) -> DataFrame:
    """``documents`` whose texts have lost all repeated strings of ``window`` bytes.

    Characters that a removal cuts through go too. A column n_chars is brought up to
    date, others stay as they are; NULL texts become empty; repeated rows all stay.
    """
    own_key, cleaned_id, key, kept = (unused(documents, c) for c in ("own_key", "cleaned_id", "key", "kept"))

    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode(errors="ignore"))

    cleaned = (remove_repeated_bytes(documents, window)
               .select(F.col("doc_id").alias(cleaned_id), F.col("text_key").alias(key), F.col("kept").alias(kept))
               .dropDuplicates([cleaned_id, key]))
    joined = (documents.withColumn(own_key, text_key(F.col("text"))).drop("text")
              .join(cleaned, F.col("doc_id").eqNullSafe(F.col(cleaned_id)) & (F.col(own_key) == F.col(key)))
              .withColumn("text", decode(kept)))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return joined.select(documents.columns)
