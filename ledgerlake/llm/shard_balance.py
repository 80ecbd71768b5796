"""Sharding: documents spread over shards that are equal in bytes, tokens and rows.

Equal texts form a group and stay on one shard. Spark sums each group's vector
(bytes, tokens, rows); small groups are summed further into a fixed number of
bundles. Vector bin packing then places large groups and bundles, largest first,
where the dot product of their vector with the shard's residual capacity is
highest, and a few swaps even out the remaining difference in bytes. The planner sees a number of items that depends on its parameters only,
however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import number_rows, stored, text_key

MEASURES = ("size", "tokens", "n")


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``vectors`` has a row per item and a column per measure.

    An item goes to the fitting shard whose residual capacity has the highest dot
    product with it, and where none fits, to the one that it overfills least.
    """
    totals = vectors.sum(axis=0)
    share = vectors * shards / np.where(totals > 0, totals, 1)
    residual = np.ones((shards, vectors.shape[1]))
    placed = np.zeros(len(vectors), dtype=np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        left = residual - share[i]
        fits = (left >= 0).all(axis=1)
        best = (np.argmax(np.where(fits, residual @ share[i], -np.inf)) if fits.any()
                else np.argmax(left.min(axis=1)))
        placed[i] = best
        residual[best] = left[best]
    return placed


def level(size: np.ndarray, placed: np.ndarray, shards: int, rounds: int = 1000) -> np.ndarray:
    """Swaps items between the fullest and the emptiest shard while that evens out ``size``."""
    placed = placed.copy()
    for _ in range(rounds):
        held = np.bincount(placed, weights=size, minlength=shards)
        full, empty = held.argmax(), held.argmin()
        ours, theirs = np.flatnonzero(placed == full), np.flatnonzero(placed == empty)
        if not len(ours) or not len(theirs):
            break
        theirs = theirs[np.argsort(size[theirs], kind="stable")]
        gap = held[full] - held[empty]
        at = np.searchsorted(size[theirs], size[ours] - gap / 2).clip(0, len(theirs) - 1)
        off = np.abs(size[ours] - size[theirs[at]] - gap / 2)
        best = off.argmin()
        if off[best] >= gap / 2:
            break
        placed[ours[best]], placed[theirs[at[best]]] = empty, full
    return placed


def estimated_tokens(text: Column) -> Column:
    """Number of space-separated words, a cheap measure in proportion to tokens."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def balance_shards(documents: DataFrame, shards: int = 8, bundles: int = 4096) -> DataFrame:
    """doc_id, size, text_crc32, parts, shard and slot of every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``slot`` numbers the rows of a
    shard from 0. A group is placed by itself when it holds more than 1/``bundles``
    of any measure (so at most 3 x ``bundles`` groups are); one that exceeds half
    a shard is first split into parts by doc_id. ``parts`` is their number, 1 where
    equal texts lie together. A NULL text counts as an empty
    one; repeated rows are rows like any other; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(documents.select(
        "doc_id", text_key(F.col("text")).alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        estimated_tokens(text).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                     F.count("*").alias("n"))
    total = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("size", "tokens")),
                     F.count("*").alias("n")).first()
    share = F.greatest(*(F.col(m) / F.lit(float(max(total[m], 1))) for m in MEASURES))
    large = stored(groups.withColumn("share", share).filter(F.col("share") > 1 / bundles)
                   .select("key", F.when(F.col("share") * shards > 0.5,
                                         F.ceil(F.col("share") * shards * 16))
                           .otherwise(1).cast("int").alias("parts")), "shard-large-groups")
    bundle = F.pmod(F.xxhash64("key"), F.lit(bundles)).cast("string")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("string")
    items = (rows.join(F.broadcast(large), "key", "left")
             .withColumn("item", F.when(F.col("parts").isNull(), bundle)
                         .otherwise(F.concat_ws("/", F.hex("key"), part))))
    sums = items.groupBy("item").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("item").collect()
    vectors = np.array([r[1:] for r in sums], dtype=float).reshape(-1, 3)
    placed = level(vectors[:, 0], place(vectors, shards), shards)
    where = documents.sparkSession.createDataFrame(
        [(r[0], int(s)) for r, s in zip(sums, placed, strict=True)], "item string, shard int")
    return number_rows(items.join(F.broadcast(where), "item")
                       .select("doc_id", "size", "text_crc32", F.coalesce("parts", F.lit(1)).alias("parts"), "shard"),
                       "shard", ["doc_id", "text_crc32", "size"], "slot")
