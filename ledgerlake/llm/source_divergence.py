"""How far the vocabulary of each source lies from that of the other sources of its language.

Copies of a text are collapsed first: each different text of a language is tokenized
once and counts as often as each source has it. A source's share of a term is smoothed
by one occurrence of every kept term, so no share is zero. Two sources are compared by
``(p - q)^2 / q`` over all kept terms. Only terms that both have are joined; what a term
of one source adds depends on its count alone, and is taken from how many terms have
that count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored, text_key

#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Terms that a task holds before it hands on its counts, over all sources.
TERMS_HELD = 400_000
#: UTF-8 bytes of terms, A-Z in lower case; all others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def _distinct_texts(documents: DataFrame) -> DataFrame:
    """lang, text (bytes) and how many rows of each source have it, once per text and language."""
    read = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                              for c in ("lang", "source", "text")])
    rows = read.select("lang", "source", text_key(F.col("text")).alias("key"), "text")
    copies = (rows.groupBy("lang", "key", "source").agg(F.count("*").alias("rows"))
              .groupBy("lang", "key").agg(F.collect_list(F.struct("source", "rows")).alias("copies")))
    texts = rows.groupBy("lang", "key").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "key"]).select("lang", F.col("text").cast("binary").alias("text"), "copies")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and rows with it, per language and source."""
    occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
    rows: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in occurrences.items():
            holding = rows[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), pa.repeat(source, len(found)),
                 pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                 pa.array([holding[term] for term in found], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        occurrences.clear()
        rows.clear()

    for batch in batches:
        for lang, text, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            terms = text.translate(_TERM_BYTES).split()
            if len(copies) == 1 and copies[0]["rows"] == 1:
                occurrences[lang, copies[0]["source"]].update(terms)
                rows[lang, copies[0]["source"]].update(set(terms))
                continue
            found = Counter(terms)
            for copy in copies:
                total, holding = occurrences[lang, copy["source"]], rows[lang, copy["source"]]
                for term, n in found.items():
                    total[term] += n * copy["rows"]
                    holding[term] += copy["rows"]
        if sum(map(len, occurrences.values())) > TERMS_HELD:
            yield from counted()
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, at least 1; NULL without kept terms."""
    whole = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _kept_terms(documents: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, n (there), lang_n (in the language) and first (true once per term and language)."""
    counted = (_distinct_texts(documents).mapInArrow(_count_terms, _COUNTS)
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (counted.withColumns({"lang_docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term),
                                 "first": F.col("source") == F.min("source").over(term)})
            .filter(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value: the gap between them over all kept terms."""
    a, b = (groups.select("lang", F.col("source").alias(s), F.col("none").alias(f"{s}0"), "terms") for s in "ab")
    both = a.join(b.drop("terms"), "lang").filter("a <> b")

    # A term that only one of the two has, or that counts as such here.
    by_count = kept.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other0"))
    own = groups.select("lang", "source", F.col("none").alias("own0"))
    alone = (by_count.join(own, ["lang", "source"]).join(other, "lang").filter("source <> other")
             .groupBy("lang", "source", "other")
             .agg(F.sum(F.col("times") * (_gap(F.col("p"), F.col("other0")) - _gap(F.col("own0"), F.col("other0")))).alias("as_p"),
                  F.sum(F.col("times") * (_gap(F.col("other0"), F.col("p")) - _gap(F.col("other0"), F.col("own0")))).alias("as_q")))

    # What such terms add too much where both sources have them, for each order of the two.
    x, y = (kept.join(own, ["lang", "source"]).select("lang", "term", F.col("source").alias(s), F.col("p").alias(f"{s}p"),
                                                      F.col("own0").alias(f"{s}0")) for s in "ab")

    def excess(s: str, t: str) -> Column:
        p, p0, q, q0 = (F.col(c) for c in (f"{s}p", f"{s}0", f"{t}p", f"{t}0"))
        return F.sum(_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0))

    shared = (x.join(y, ["lang", "term"]).filter("a < b").groupBy("lang", "a", "b")
              .agg(excess("a", "b").alias("ab"), excess("b", "a").alias("ba")))
    shared = shared.select("lang", F.explode(F.array(
        F.struct("a", "b", F.col("ab").alias("shared")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("ba").alias("shared")))).alias("s")).select("lang", "s.*")

    value = (F.col("terms") * _gap(F.col("a0"), F.col("b0")) + F.coalesce("as_p", F.lit(0))
             + F.coalesce("as_q", F.lit(0)) + F.coalesce("shared", F.lit(0)))
    return (both.join(alone.select("lang", F.col("source").alias("a"), F.col("other").alias("b"), "as_p"), ["lang", "a", "b"], "left")
            .join(alone.select("lang", F.col("source").alias("b"), F.col("other").alias("a"), "as_q"), ["lang", "a", "b"], "left")
            .join(shared, ["lang", "a", "b"], "left")
            .select("lang", F.col("a").alias("source"), F.col("b").alias("item"), F.coalesce(value, F.lit(0)).alias("value")))


def source_divergence(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares the sources of each language by their terms.

    A term is a run of ASCII letters, in lower case, and characters beyond ASCII. A
    language keeps the terms that at least ``min_docs`` of its rows have. Returns
    lang, source, part, item, value and rank (from 1, largest value first, then by item):

    * part ``pair``: every other source of the language, with the gap between the two;
    * part ``term``: up to ``top_terms`` terms that the source has more often than its
      language, with the gap between these two shares.

    NULL in text, lang or source counts as empty; an empty source is a source like any
    other. Repeated rows all count. A source without terms is compared like the others;
    without kept terms, all gaps of a language are 0. No rows give no rows. Other columns
    are ignored. A language with one source has no pairs.
    """
    kept = stored(_kept_terms(documents, min_docs), "source-terms")
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (named.distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]))
    groups = stored(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "source-sizes")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"),
                                          _gap(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (_pairs(shares.drop("q"), groups).withColumn("rank", F.row_number().over(best)).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
                         .withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


#: What ``source_divergence`` returns for a table ``documents``, in DuckDB's SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS row,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
t AS (SELECT lang, source, row, unnest(terms) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT row) >= 3),
v AS (SELECT lang, count(*) AS v, sum(n) AS total FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce(total, 0) AS total FROM (SELECT DISTINCT lang, source FROM d)
      LEFT JOIN (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL) USING (lang, source)),
p AS (SELECT lang, source, term, coalesce(c.n, 0) AS n,
             1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (g.total + v.v)::HUGEINT AS p,
             1 + 1000000000::HUGEINT * (k.n + 1) // (v.total + v.v)::HUGEINT AS q
      FROM g JOIN v USING (lang) JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(s.value, 0) AS value
          FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
                     FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
          ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
found AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL
          SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
