"""Documents packed into compressed batches, and questions that batches ask each other.

Finding repeats means comparing every part of every document with all others. A
row per part would cost far more than the parts themselves, so documents travel in
batches: one row holds about a megabyte of text. A batch sends each group the keys
it has, once however often it has them, and gets one bit back for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import release_memory, stored

#: UTF-8 bytes of text in a batch; a longer document has a batch of its own.
BATCH_BYTES = 1 << 20
#: Stands for a NULL doc_id, which so counts as the smallest.
NO_ID = np.iinfo(np.int64).min
#: Bytes of a hash that are sent.
KEY_BYTES = 7


def pack_batches(documents: DataFrame) -> DataFrame:
    """A stored table of batches: batch, doc_ids, sizes (UTF-8 bytes) and texts (compressed)."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdCompressor(level=3)
        first = TaskContext.get().partitionId() << 32
        made, ids, texts, held = 0, [], [], 0

        def row() -> pd.DataFrame:
            return pd.DataFrame({"batch": [first + made], "doc_ids": [np.array(ids, dtype=np.int64)],
                                 "sizes": [np.array([len(t) for t in texts], dtype=np.int64)],
                                 "texts": [press.compress(b"".join(texts))]})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].to_numpy(), frame["text"], strict=True):
                text = (text or "").encode()
                if ids and held + len(text) > BATCH_BYTES:
                    yield row()
                    made, ids, texts, held = made + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if ids:
            yield row()
        release_memory()

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
    return stored(rows.mapInPandas(
        pack, "batch long, doc_ids array<long>, sizes array<long>, texts binary"), "batches")


def unpack(batch) -> tuple[np.ndarray, np.ndarray, bytes]:
    """doc_ids, the bounds of the texts (one more than there are texts) and the joined UTF-8 bytes."""
    text = zstandard.ZstdDecompressor().decompress(batch.texts, max_output_size=max(1, sum(batch.sizes)))
    return np.asarray(batch.doc_ids), np.concatenate([[0], np.cumsum(batch.sizes)]), text


def text_keys(text: bytes, bounds: np.ndarray) -> list[bytes]:
    """The key of each text, as ``common.text_key`` gives it."""
    return [hashlib.md5(text[a:b]).digest() for a, b in pairwise(bounds.tolist())]


def short_keys(keys: np.ndarray) -> bytes:
    """The upper bytes of 64-bit keys, one key after another."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def long_keys(short: bytes) -> np.ndarray:
    keys = np.zeros((len(short) // KEY_BYTES, 8), dtype=np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(short, dtype=np.uint8).reshape(-1, KEY_BYTES)
    return keys.view(">u8").ravel().astype(np.uint64)


def grouped(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every group with the positions of its members, in a fixed order."""
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part):
            yield int(group[part[0]]), part


def with_replies(batches: DataFrame, replies: DataFrame, columns: list[str],
                 name: str = "replies") -> DataFrame:
    """``batches`` with the replies to each as ``name``: an array of structs with ``columns``."""
    gathered = replies.groupBy("batch").agg(F.collect_list(F.struct(*columns)).alias(name))
    return batches.join(gathered, "batch", "left")


def each_batch(batches: DataFrame, work: Callable[..., Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``work`` applied to one batch row at a time."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch in frame.itertuples(index=False):
                yield from work(batch)
            release_memory()

    return batches.mapInPandas(run, schema)
