"""Packing tokenised documents into training sequences with little padding.

A document's tokens are cut into full windows and one shorter rest. How often
each length occurs is a small histogram, whatever the size of the corpus. For it,
combinations of two or three lengths that fill a window exactly are enumerated,
non-negative least squares gives how often to use each of them, the counts are
rounded, and what remains is packed greedily. Spark then hands the pieces of each
length out to the places that the plan has for them.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.common import number_rows, stored

#: How byte-level vocabularies split a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that is too long for the pattern above; such texts take a slower tokenizer with the same ids.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file.

    Token ids have to follow the order of merges, as they do in such files.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in told["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of a text of any kind and length, by the ``tokenizers`` JSON file at ``path``."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    return load_tokenizer(path).encode(text, allowed_special="all")


def cut_documents(documents: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Pieces of at most ``window`` tokens, in full windows from the document's start.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = SparkFiles.get(name)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*token_ids(text or "", path), end_id], dtype="<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                               ).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def combinations(window: int) -> np.ndarray:
    """Two or three lengths that fill a window, one row each; 0 stands for none.

    Every length is in a pair and in several triples, about five per length in all.
    """
    a = np.arange(1, window // 2 + 1)
    found = [np.stack([np.zeros_like(a), a, window - a], axis=1)]
    for parts in (2, 3, 4, 6):
        a = np.arange(1, window - 1)
        b = np.maximum((window - a) // parts, 1)
        found.append(np.stack([a, b, window - a - b], axis=1))
    rows = np.sort(np.concatenate(found), axis=1)
    return np.unique(rows[rows[:, 2] > 0], axis=0)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to meet the histogram.

    Accelerated projected gradient; the matrix of combinations is never built.
    """
    used = combos > 0

    def made(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), np.repeat(x, 3), minlength=len(histogram)) * (
            np.arange(len(histogram)) > 0)

    def slope(residual: np.ndarray) -> np.ndarray:
        return (residual[combos] * used).sum(axis=1)

    top = np.ones(len(combos))
    for _ in range(20):
        top = slope(made(top / np.linalg.norm(top)))
    rate = 1 / (1.05 * np.linalg.norm(top))
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(ahead - rate * slope(made(ahead) - histogram), 0)
        quicker = (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead = new + (pace - 1) / quicker * (new - x)
        x, pace = new, quicker
    return x


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times) for all pieces shorter than a window; ``histogram`` counts each length."""
    left = histogram.astype(np.int64).copy()
    plan = []

    def use(lengths: tuple[int, ...], times: int) -> None:
        for n in lengths:
            left[n] -= times
        plan.append((lengths, times))

    combos = combinations(window)
    wanted = np.rint(repeat_counts(combos, histogram)).astype(np.int64)
    for i in np.argsort(-wanted, kind="stable"):
        if not wanted[i]:
            break
        lengths = tuple(int(n) for n in combos[i] if n)
        times = min([wanted[i], *(left[n] // lengths.count(n) for n in lengths)])
        if times > 0:
            use(lengths, int(times))
    while left.any():
        lengths, room = [], window
        spare = left.copy()
        while room and (fitting := np.flatnonzero(spare[:room + 1])).size:
            n = int(fitting[-1])
            lengths.append(n)
            spare[n] -= 1
            room -= n
        use(tuple(lengths), int(min(left[n] // lengths.count(n) for n in set(lengths))))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan as (length, first rank, last rank, first sequence, offset).

    The pieces of a length whose ranks lie in a range go, one each, to consecutive
    sequences, at the same offset.
    """
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            first = rank.get(n, 0)
            rows.append((n, first, first + times - 1, sequence, offset))
            rank[n] = first + times
            offset += n
        sequence += times
    return rows


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file; ``end_id`` ends a document.
    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and
    ids. A NULL text counts as empty and gives its end token alone; repeated rows
    are packed each; a text of any length is cut, never shortened; no rows give no
    rows. Other columns are ignored.
    """
    pieces = stored(cut_documents(documents, tokenizer, window, end_id), "packing-pieces")
    histogram = np.zeros(window, dtype=np.int64)
    for r in pieces.filter(F.col("length") < window).groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    plan = plan_sequences(histogram, window)
    full_from = sum(times for _, times in plan)
    where = documents.sparkSession.createDataFrame(
        [*places(plan), (window, 0, 2 ** 62, full_from, 0)],
        "at_length long, first long, last long, sequence long, offset long")
    ranked = number_rows(pieces, "length", ["doc_id", "start", "ids_crc32"], "rank", cells=64)
    return (ranked.join(F.broadcast(where), (F.col("length") == F.col("at_length"))
                        & F.col("rank").between(F.col("first"), F.col("last")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
                    "offset", "ids"))
