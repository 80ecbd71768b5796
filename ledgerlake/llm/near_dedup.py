"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its registers are truncated minima of
exponential variables, spaced exponentially, so the registers of a union are the maxima
of those of its parts. Documents that agree on a whole band of registers are candidates.
They gather in families, in which the number of greater, smaller and equal registers
gives the most likely similarity of a pair; pairs that may reach the threshold are
verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import NO_ID, each_batch, pack_batches, text_keys, unpack, with_replies
from ledgerlake.llm.common import release_memory, stored, text_key, unused, working_tables
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.hashing import BASE, BYTE_VALUES, RunHashes, find_words, mix

SHINGLE_WORDS = 5
REGISTERS = 252
#: How often a pair at the threshold may differ in all bands.
MISSED = 3e-6
#: Spacing, rate and largest value of registers.
SPACING, RATE, LARGEST = 1.001, 20.0, 2 ** 16 - 1
#: Estimates this far below the threshold are still verified: over five standard deviations.
MARGIN = 0.13
#: Members of a family that meet in one task.
BLOCK = 2048
#: Members of a larger family that meet all others first, about.
REPRESENTATIVES = 16
#: Bytes of sets that a batch sends at once, about.
SENT_BYTES = 16 << 20
#: Byte values for which A-Z equal a-z.
LOWER_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of all texts, and where those of each text start.

    A text with fewer words than a shingle has one for the whole sequence.
    """
    _, _, document, words = find_words(text, bounds, LOWER_VALUES)
    hashes = RunHashes(words)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    at = np.flatnonzero(document[:n] == document[len(words) - n:])
    counts = np.bincount(document, minlength=len(bounds) - 1)
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    value = np.concatenate([hashes.of_length(SHINGLE_WORDS)[at], hashes.of(ends[short] - counts[short], ends[short])])
    owner = np.concatenate([document[at], short])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def registers(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of the sets that start at ``starts``; none of them is empty."""
    made = np.empty((len(starts), REGISTERS), dtype=np.uint16)
    for i, factor in enumerate(FACTORS):
        smallest = np.minimum.reduceat(values * factor, starts)
        exponential = -np.log1p(-(smallest + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
        made[:, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, LARGEST)
    return made


def band_size(threshold: int) -> int:
    """Registers in a band: as many as still let pairs at the threshold (per cent) meet."""
    return max(n for n in range(1, REGISTERS + 1) if REGISTERS % n == 0 and (
        n == 1 or (1 - (threshold / 100) ** n) ** (REGISTERS // n) <= MISSED))


def bands(made: np.ndarray, size: int) -> np.ndarray:
    """One hash per band of ``size`` registers; equal only for the same band with equal registers."""
    weights = np.array([pow(BASE, i, 1 << 64) for i in range(size)], dtype=np.uint64)
    sums = (made.reshape(-1, REGISTERS // size, size).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)
    return mix(sums + FACTORS[:REGISTERS // size]).view(np.int64)


def likely_similarity(greater: np.ndarray, smaller: np.ndarray, n: int, others: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set of size ``n`` with ``others``.

    ``greater`` and ``smaller`` count its registers beyond and below theirs. For narrow
    spacing the likelihood is highest at the smaller root of a quadratic equation.
    """
    equal = REGISTERS - greater - smaller
    u = n / (n + others)
    v = 1 - u
    linear = equal * (u ** 2 + v ** 2) + greater * v ** 2 + smaller * u ** 2
    root = np.sqrt(np.maximum(linear ** 2 - 4 * REGISTERS * equal * (u * v) ** 2, 0))
    return (linear - root) / (2 * REGISTERS * u * v)


def links(sets: list[np.ndarray], threshold: int, group: np.ndarray,
          side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Verified links that connect all sets whose similarity reaches the threshold (per cent).

    Sets of one ``group``, or that earlier links connect, are not compared. With
    ``side``, only sets of different sides are.
    """
    sizes = np.array([len(s) for s in sets])
    made = registers(np.concatenate(sets), np.cumsum(sizes) - sizes)
    group = group.copy()
    for x in range(1, len(sets)):
        low, high = np.minimum(sizes[:x], sizes[x]), np.maximum(sizes[:x], sizes[x])
        may = (group[:x] != group[x]) & (100 * low >= threshold * high)
        if side is not None:
            may &= side[:x] != side[x]
        others = np.flatnonzero(may)
        if not len(others):
            continue
        estimate = likely_similarity((made[others] < made[x]).sum(axis=1), (made[others] > made[x]).sum(axis=1),
                                     sizes[x], sizes[others])
        near = estimate >= threshold / 100 - MARGIN
        others = others[near][np.argsort(-estimate[near])]
        while len(others):
            tried, others = others[:16], others[16:]
            joined = np.concatenate([sets[y] for y in tried])
            at = np.searchsorted(sets[x], joined).clip(0, sizes[x] - 1)
            shared = np.add.reduceat(sets[x][at] == joined, np.cumsum(sizes[tried]) - sizes[tried], dtype=np.int64)
            for y in tried[100 * shared >= threshold * (sizes[x] + sizes[tried] - shared)]:
                if group[y] != group[x]:
                    yield x, int(y)
                    group[group == group[y]] = group[x]
            others = others[group[others] != group[x]]


def _sketch(batch, band: int) -> Iterator[pd.DataFrame]:
    doc_ids, bounds, text = unpack(batch)
    values, starts = shingles(text, bounds)
    n = np.diff(starts)
    some = np.flatnonzero(n)
    rows = pd.DataFrame({"doc_id": doc_ids, "batch": batch.batch, "place": np.arange(len(n)),
                         "text_key": text_keys(text, bounds), "n_shingles": n, "node": None, "bands": None}).astype({"node": "Int64"})
    if len(some):
        digest = np.add.reduceat(mix(values ^ np.uint64(BASE)), starts[some])
        rows.loc[some, "node"] = mix(digest + n[some].astype(np.uint64)).view(np.int64)
        rows["bands"] = rows["bands"].astype(object)
        made = bands(registers(values, starts[some]), band)
        held = [None] * len(n)
        for i, b in zip(some, made, strict=True):
            held[i] = b
        rows["bands"] = held
    yield rows


def _send_sets(batch) -> Iterator[pd.DataFrame]:
    """The sets of the wanted documents, once for each pair of blocks that they are in."""
    columns = ["task", "family", "first", "second", "block", "node", "component", "data"]
    rows, held = [], 0
    if batch.replies is not None:
        _, bounds, text = unpack(batch)
        values, starts = shingles(text, bounds)
        for r in batch.replies:
            data = values[starts[r["place"]]:starts[r["place"] + 1]].tobytes()
            for pair in r["pairs"]:
                rows.append((r["task"], r["family"], pair["first"], pair["second"], r["block"], r["node"],
                             r["component"], data))
                held += len(data)
                if held > SENT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
    yield pd.DataFrame(rows, columns=columns)


def _link_families(frame: pd.DataFrame, threshold: int) -> pd.DataFrame:
    found = []
    for (_, first, second), members in frame.groupby(["family", "first", "second"], sort=False):
        nodes = members["node"].to_numpy()
        side = members["block"].to_numpy() if first != second else None
        sets = [np.frombuffer(d, dtype=np.uint64) for d in members["data"]]
        found += [(nodes[x], nodes[y]) for x, y in links(sets, threshold, members["component"].to_numpy(), side)]
    release_memory()
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _pair(a: Column, b: Column) -> Column:
    return F.struct(F.least(a, b).cast("int").alias("first"), F.greatest(a, b).cast("int").alias("second"))


def _first_meetings(families: DataFrame) -> DataFrame:
    """Every set with its own block of the family; a few representatives with all blocks."""
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    everywhere = (blocks > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < REPRESENTATIVES)
    return (families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("component", F.col("node"))
            .withColumn("pairs", F.when(everywhere, F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: _pair(b, b)))
                        .otherwise(F.array(_pair(F.col("block"), F.col("block"))))).drop("size"))


def _later_meetings(families: DataFrame, linked: DataFrame) -> DataFrame:
    """For families of several blocks: sets outside the largest component with all others.

    Blocks of these sets come first; those of the largest component meet only them.
    """
    now = families.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = now.groupBy("family", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("family").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("most"))
               .filter((F.col("size") > BLOCK) & (F.col("size") > F.col("most.n"))))
    apart = F.ceil((F.col("size") - F.col("most.n")) / BLOCK)
    joined = F.ceil(F.col("most.n") / BLOCK)
    inside = F.col("component") == F.col("most.component")
    return (now.join(largest, "family")
            .withColumn("block", F.when(inside, apart + F.pmod(F.xxhash64("node"), joined))
                        .otherwise(F.pmod(F.xxhash64("node"), apart)).cast("int"))
            .withColumn("pairs", F.transform(
                F.sequence(F.lit(0), F.when(inside, apart).otherwise(apart + joined) - 1),
                lambda b: _pair(F.col("block"), b))).drop("size", "most"))


def near_duplicates(documents: DataFrame, threshold: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key for every row of ``documents``.

    Documents whose shingle sets share at least ``threshold`` % of their union are linked;
    ``component_id`` is the smallest doc_id that links lead to, and the document that
    has it is ``kept``. Words are parted by ASCII white space, and A-Z count as a-z.
    Equal sets are one node, however many documents have it. A family beyond 2,048
    sets is compared in blocks, which share some representatives; only sets that this
    leaves outside the largest component meet the other blocks. Documents without
    words, NULL included, are linked with nothing. A NULL doc_id counts as the
    smallest. Other columns are ignored; no rows give no rows.
    """
    batches = pack_batches(documents)
    band = band_size(threshold)
    sketched = stored(each_batch(
        batches, lambda batch: _sketch(batch, band), "doc_id long, batch long, place int, text_key binary, n_shingles long, node long, "
        "bands array<long>"), "sketches")
    nodes = stored(sketched.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("batch", "place", "bands")).alias("of")), "sketch-nodes")
    banded = nodes.select("node", F.explode("of.bands").alias("band"))
    pivots = (banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .filter("low < high"))
    candidates = (banded.join(pivots, "band")
                  .select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")))
    families = stored(connected_components(candidates).withColumnRenamed("component", "family"), "families")
    tasks = families.count() // BLOCK + 1

    def compare(meetings: DataFrame) -> DataFrame:
        wanted = meetings.join(nodes, "node").select(
            "of.batch", "of.place", "node", "family", "component", "block", "pairs",
            F.pmod(F.xxhash64("family"), F.lit(tasks)).alias("task"))
        sets = each_batch(
            with_replies(batches, wanted, ["place", "node", "family", "component", "block", "pairs", "task"]), _send_sets,
            "task long, family long, first int, second int, block int, node long, component long, data binary")
        return sets.groupBy("task", "first", "second").applyInPandas(
            lambda frame: _link_families(frame, threshold), "a long, b long")

    linked = connected_components(compare(_first_meetings(families)))
    later = stored(_later_meetings(families, linked), "later-meetings")
    if not later.isEmpty():
        linked = connected_components(compare(later).unionByName(
            linked.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    of_node = nodes.select("node", "doc_id").join(linked, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = of_node.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component = of_node.join(smallest, "component").select("node", "smallest")
    own = F.coalesce("smallest", "doc_id")
    return (sketched.select("doc_id", "n_shingles", "node", "text_key").join(component, "node", "left")
            .select(F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "n_shingles",
                    F.nullif(own, F.lit(int(NO_ID))).alias("component_id"), (F.col("doc_id") == own).alias("kept"),
                    "text_key"))


def keep_one_of_each(documents: DataFrame, threshold: int = 80) -> DataFrame:
    """``documents`` without near duplicates: of every group, the one with the smallest doc_id.

    Documents are linked from ``threshold`` % of shared shingles.
    Of repeated rows one stays. Rows with that doc_id but different texts all stay, and
    so do documents without text. Other columns stay as they are.
    """
    kept_id, kept_key, key = (unused(documents, c) for c in ("kept_id", "kept_key", "key"))
    with working_tables(documents.sparkSession):
        kept = stored(near_duplicates(documents, threshold).filter("kept").select(
            F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key)).distinct(), "kept", lasting=True)
    return (documents.withColumn(key, text_key(F.col("text")))
            .join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)), "left_semi")
            .dropDuplicates(["doc_id", key]).drop(key))
