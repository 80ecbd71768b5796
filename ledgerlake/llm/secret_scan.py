"""Secrets in texts: known forms, and strings that look drawn at random.

Two character Markov models are compared. One is counted on labelled random strings,
digests in the encodings that keys are written in; the other on ordinary words and
identifiers, the short strings of the documents themselves. A longer string with
letters and digits is a secret if the logarithm of its likelihood ratio is high enough.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of keys and identifiers; a state of the models each.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Shortest string that the models judge. Shorter ones are samples of ordinary identifiers.
SHORTEST = 16
#: Labelled random strings in each encoding.
RANDOM_STRINGS = 10_000
#: Steps from each character that are assumed before any is counted.
PRIOR_STEPS = 20
#: Bytes of text that are counted at once.
PIECE = 1 << 20
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind string, start int, end int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
_MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]", re.DOTALL)
_STATE = np.full(256, len(ALPHABET), dtype=np.uint8)
_STATE[np.frombuffer(ALPHABET, dtype=np.uint8)] = np.arange(len(ALPHABET))


def count_steps(text: bytes, longest: int | None = None) -> np.ndarray:
    """How often each character follows each other one, in strings of up to ``longest`` characters."""
    states = _STATE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], states < len(ALPHABET), [False]]).astype(np.int8)))
    length = edges[1::2] - edges[::2]
    inside = states[states < len(ALPHABET)].astype(np.int32)
    follows = np.ones(len(inside), dtype=bool)
    follows[np.cumsum(length) - length] = False
    if longest is not None:
        follows &= np.repeat(length <= longest, length)
    at = np.flatnonzero(follows)
    steps = np.bincount(inside[at - 1] * len(ALPHABET) + inside[at], minlength=len(ALPHABET) ** 2)
    return steps.reshape(len(ALPHABET), -1)


def likelihood(steps: np.ndarray) -> np.ndarray:
    """Logarithms of the chances of each step. After rare characters, others are as likely as overall."""
    overall = steps.sum(axis=0) + 0.5
    seen = steps + PRIOR_STEPS * overall / overall.sum()
    return np.log(seen / seen.sum(axis=1, keepdims=True))


def random_steps() -> np.ndarray:
    """Steps in labelled random strings: digests as hexadecimal digits, base 64 and base 32."""
    digests = [hashlib.sha256(b"%d" % i).digest() for i in range(RANDOM_STRINGS)]
    return count_steps(b" ".join(encode(d) for d in digests for encode in (
        lambda d: d.hex().encode(), base64.b64encode, base64.b32encode)))


def ordinary_steps(documents: DataFrame) -> np.ndarray:
    """Steps in the ordinary identifiers of all ``documents``: their strings below ``SHORTEST``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ALPHABET), len(ALPHABET)), dtype=np.int64)
        for batch in batches:
            held, size = [], 0
            for text in batch.column(0).to_pylist():
                held.append(text)
                size += len(text)
                if size > PIECE:
                    total += count_steps(b" ".join(held), SHORTEST - 1)
                    held, size = [], 0
            total += count_steps(b" ".join(held), SHORTEST - 1)
        step = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(total.ravel()[step])], names=["step", "n"])

    texts = documents.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    steps = np.zeros(len(ALPHABET) ** 2, dtype=np.int64)
    for row in texts.mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect():
        steps[row.step] = row.n
    return steps.reshape(len(ALPHABET), -1)


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assigned passwords and tokens, access keys and long hexadecimal strings."""
    lower = text.encode().lower()
    found = []
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def find_secrets(text: str, ratio: np.ndarray, threshold: float) -> list[tuple[int, int, str]]:
    """All secrets by start, then kind. ``ratio`` has what each step adds to the logarithm."""
    known = known_secrets(text)
    found = list(known)
    for m in _LONG.finditer(text):
        if _MIXED.search(m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in known):
            states = _STATE[np.frombuffer(m[0].encode(), dtype=np.uint8)]
            if ratio[states[:-1], states[1:]].sum() >= threshold:
                found.append((*m.span(), "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(documents: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Adds ``secrets``: kind, start and end (in characters, end exclusive) of each secret in ``text``.

    Kinds are ``assign`` (a password, secret, token or API key with a value of 6
    characters or more), ``access`` (a cloud access key id), ``hex`` (24 or more
    lower-case hexadecimal digits), and ``random``: another string of letters and digits
    that is e^``threshold`` times likelier among random strings than among the
    identifiers of ``documents``. Spans of the first three kinds may overlap each other;
    a random string never overlaps them.

    A NULL or empty text has no secrets. Repeated rows each get their own. All other
    columns stay; a column ``secrets`` is replaced.
    """
    ratio = likelihood(random_steps()) - likelihood(ordinary_steps(documents))

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": start, "end": end}
                           for start, end, kind in find_secrets(text, ratio, threshold)] for text in texts], dtype=object)

    return documents.withColumn("secrets", scan(F.coalesce(F.col("text"), F.lit(""))))
