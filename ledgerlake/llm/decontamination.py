"""Benchmark decontamination by winnowing.

Texts are sequences of lower-case words. Of every window of words, winnowing keeps
the smallest k-gram hash, so whenever a document and a benchmark item share a whole
window, both keep the same k-gram of it. Joining the kept fingerprints therefore
finds every shared window; each hit is then extended word by word, which confirms
it exactly. Items shorter than a window are found through one of their words.

Everything is a Spark expression or a join. Documents are read once: a kept k-gram
carries the few words around it that the extension needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import let, stored, unused

#: Words that a document has to share with an item, and words in a hashed k-gram.
WINDOW, K = 10, 4
#: Low bits of a packed fingerprint hold its place, the rest its hash.
PLACE_BITS = 31
#: Bits of the table that tells which fingerprints any benchmark item has.
TABLE_BITS = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words: runs of a-z, 0-9 and characters beyond ASCII; A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    words = F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _pack(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _winnowed(words: Column) -> Column:
    """Packed fingerprints: the smallest k-gram of every whole window, leftmost on ties."""
    grams = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - K),
        lambda i: _pack(F.xxhash64(*(F.get(words, i + j) for j in range(K))), i)))
    width = WINDOW - K + 1
    minima = let(grams, lambda g: F.transform(
        F.sequence(F.lit(1), F.size(g) - width + 1), lambda i: F.array_min(F.slice(g, i, width))))
    return F.when(F.size(words) >= WINDOW, F.array_distinct(minima)).otherwise(F.array().cast("array<long>"))


def _single_words(words: Column) -> Column:
    """Packed fingerprints of single words, which never equal one of a k-gram on purpose."""
    return F.transform(words, lambda w, i: _pack(F.xxhash64(w, F.lit("word")), i))


def _around(words: Column, packed: Column) -> Column:
    """A fingerprint with its place and the words that any window holding it can have."""
    place = packed.bitwiseAND(F.lit(2 ** PLACE_BITS - 1)).cast("int")
    before = F.least(place, F.lit(WINDOW - 1))
    return F.struct(F.shiftright(packed, PLACE_BITS).alias("print"), place.alias("place"),
                    before.alias("before"),
                    F.slice(words, place - before + 1, before + WINDOW).alias("words"))


def item_prints(benchmark: DataFrame) -> DataFrame:
    """item_id, n (words in its window), print, before and words of every item's fingerprints."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             word_hashes(F.col("text")).alias("item")).filter(F.size("item") > 0)
    item = F.col("item")
    rarest = F.slice(F.sort_array(_single_words(item)), 1, 1)
    prints = F.when(F.size(item) >= WINDOW, _winnowed(item)).otherwise(rarest)
    return (items.select("item_id", F.least(F.size(item), F.lit(WINDOW)).alias("n"),
                         F.explode(F.transform(prints, lambda p: _around(item, p))).alias("at"))
            .select("item_id", "n", "at.print", F.col("at.before").alias("item_before"),
                    F.col("at.words").alias("item_words")).distinct())


def _known(prints: DataFrame) -> Column | None:
    """Test of a packed fingerprint against a bit table of ``prints``; None if there are none.

    The table has a fixed size. It only spares the join rows that cannot match.
    """
    slots = [r[0] for r in prints.select(F.pmod("print", F.lit(TABLE_BITS))).distinct().collect()]
    if not slots:
        return None
    table = [0] * (TABLE_BITS // 64)
    for s in slots:
        table[s // 64] |= 1 << (s % 64)
    signed = F.lit([t - (1 << 64) if t >> 63 else t for t in table]).cast("array<long>")

    def test(packed: Column) -> Column:
        slot = F.pmod(F.shiftright(packed, PLACE_BITS), F.lit(TABLE_BITS))
        return F.getbit(F.get(signed, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    return test


def _covered() -> Column:
    """Places of the document's words in windows that equal the item's, around one hit."""
    back, item_back = F.col("before"), F.col("item_before")
    # An item below the window length fits in one way only.
    first = F.when(F.col("n") < WINDOW, item_back).otherwise(F.least(back, item_back, F.lit(WINDOW - K)))
    last = F.when(F.col("n") < WINDOW, item_back).otherwise(0)

    def same(left: Column) -> Column:
        ours = F.slice("words", back - left + 1, F.col("n"))
        return (F.size(ours) == F.col("n")) & (ours == F.slice("item_words", item_back - left + 1, F.col("n")))

    starts = F.when(first <= back, F.filter(F.sequence(first, last), same))
    return F.array_distinct(F.flatten(F.transform(starts, lambda left: F.sequence(
        F.col("place") - left, F.col("place") - left + F.col("n") - 1))))


def row_key() -> Column:
    """Digest of doc_id and text; equal rows share it."""
    return F.unhex(F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")))))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items and covered words of every row of ``documents``.

    Returns doc_id, row_key (a digest of doc_id and text), n_words, hit_words
    (ascending places) and items (sorted ids as strings). A document word is hit
    when it lies in any occurrence of ten consecutive words of an item, or of a
    whole item that is shorter. NULL and empty texts have no words and match
    nothing; repeated documents each get the same answer; without benchmark items
    nothing is hit. Other columns are ignored.
    """
    prints = stored(item_prints(benchmark), "benchmark-prints")
    known = [(test, find) for test, find in (
        (_known(prints.filter(F.col("n") == WINDOW)), _winnowed),
        (_known(prints.filter(F.col("n") < WINDOW)), _single_words)) if test is not None]

    def candidates(words: Column) -> Column:
        found = [F.filter(find(words), test) for test, find in known]
        return F.transform(F.concat(*found), lambda p: _around(words, p))

    nothing = F.array().cast("array<struct<print:long,place:int,before:int,words:array<long>>>")
    scanned = stored(documents.select("doc_id", row_key().alias("row_key"), let(
        word_hashes(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (candidates(words) if known else nothing).alias("found"))).alias("scan"))
        .select("doc_id", "row_key", "scan.n_words", "scan.found"), "document-prints")
    hits = (scanned.select("row_key", F.explode("found").alias("at")).select("row_key", "at.*")
            .join(prints, "print")
            .select("row_key", "item_id", _covered().alias("covered")).filter(F.size("covered") > 0)
            .groupBy("row_key").agg(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("hit_words"),
                F.sort_array(F.collect_set("item_id")).alias("items")))
    return (scanned.drop("found").join(hits, "row_key", "left")
            .withColumn("hit_words", F.coalesce("hit_words", F.array().cast("array<int>")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that share ten consecutive words, or a whole shorter item, with ``benchmark``.

    Documents without text stay; repeated rows stay or go together; so do all columns.
    """
    key, hit_key = unused(documents, "key"), unused(documents, "hit_key")
    hit = (find_contamination(documents, benchmark).filter(F.size("hit_words") > 0)
           .select(F.col("row_key").alias(hit_key)).distinct())
    return (documents.withColumn(key, row_key())
            .join(stored(hit, "contaminated"), F.col(key) == F.col(hit_key), "left_anti").drop(key))
