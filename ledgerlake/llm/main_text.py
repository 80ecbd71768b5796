"""Main text of web pages by a maximum-scoring run of words and tags.

A page is a sequence of words and tags. Weights are learned from pages whose article
is marked by an ``<article>`` element: a word scores positive, unless it stands below
an element or class name that mostly holds words outside articles, and tags score
negative as far as they are rarer inside articles than outside. One linear scan finds
the contiguous run with the highest sum. Words inside the run that score negative,
such as an advert between two paragraphs, are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that hold something other than main text.
SURROUNDING = frozenset("""head script style noscript template nav header footer aside form button select
    textarea iframe object svg canvas audio video dialog menu title""".split())
#: Classes, ids and roles, as whole names, that say the same of any element.
SURROUNDING_NAMES = frozenset("""ad ads advert adverts advertisement ad-banner ad-container ad-slot banner sponsor
    sponsored promo popup modal cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent notice
    newsletter newsletter-signup subscribe share share-buttons sharing social social-links social-share sidebar
    side-bar menu main-menu navbar nav navigation breadcrumb breadcrumbs pagination pager footer site-footer
    masthead site-header comment comments comment-form comment-list comments-area disqus disqus_thread replies reply
    related related-articles related-posts recommended widget login signup search search-form contentinfo
    complementary""".split())
#: Words outside articles that every surrounding element or name is taken to have held before any page is read.
PRIOR_WORDS = 100
#: Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = re.compile(r"</(script|style|textarea|title)\s*>", re.I)
#: Comments, declarations and tags. One that is never closed ends at the next tag or with the page, and
#: nothing is read twice, so that broken markup costs no more time than any other.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)(?:>|(?=<)|\Z)", re.S)
MARKS = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
#: The lowest weight of a name.
FOREIGN = -8.0
#: Score of a text that is left out, in words.
LEFT_OUT = -0.9
#: Key of the weight of a word, which no tag can have.
WORD = "#word"


def tokens(page: str) -> list[tuple[str, str, str]]:
    """The page as (kind, name or text, attributes), kind being text, open or close."""
    found, at = [], 0
    while m := TOKEN.search(page, at):
        if m.start() > at:
            found.append(("text", page[at:m.start()], ""))
        at = m.end()
        if m[2]:
            name = m[2].lower()
            found.append(("close" if m[1] else "open", name, m[3]))
            if not m[1] and name in ("script", "style", "textarea", "title"):
                ends = (e for e in RAW.finditer(page, at) if e[1].lower() == name)
                end = next(ends, None)
                at = end.start() if end else len(page)
    if at < len(page):
        found.append(("text", page[at:], ""))
    return found


def _names(name: str, attributes: str) -> set[str]:
    """What an element says about its content: ``<nav>`` gives ``in:nav``, a class ``ad`` gives ``in:.ad``."""
    if name in ("html", "body", "main"):
        return set()
    found = {f"in:{name}"} if name in SURROUNDING else set()
    if attributes:
        found.update(f"in:.{mark}" for m in MARKS.findall(attributes) for mark in "".join(m).lower().split())
    return found


def enclosing(found: list[tuple[str, str, str]],
              known: dict[str, float] | None = None) -> Iterator[tuple[frozenset[str], bool]]:
    """For every token, the names of the elements around it, and whether it lies in the page's only article.

    With ``known``, names without a weight there are left out.

    What stands around that article says nothing about its content, so names start anew
    inside it. An element that is not closed encloses nothing, so that broken markup does
    not swallow the rest of the page; no element outlasts the one around it.
    """
    open_at: dict[str, list[int]] = {}
    end_of: dict[int, int] = {}
    articles = 0
    for i, (kind, name, _) in enumerate(found):
        if kind == "open" and name not in VOID:
            open_at.setdefault(name, []).append(i)
            articles += name == "article"
        elif kind == "close" and open_at.get(name):
            end_of[open_at[name].pop()] = i
    around: list[tuple[int, frozenset[str], bool]] = []
    names, inside = frozenset(), False
    for i, (kind, name, attributes) in enumerate(found):
        while around and around[-1][0] <= i:
            _, names, inside = around.pop()
        if kind == "open" and i in end_of:
            only = name == "article" and articles == 1
            own = set() if only else _names(name, attributes)
            if known is not None:
                own &= known.keys()
            if only or not own <= names:
                end = min(end_of[i], around[-1][0]) if around else end_of[i]
                around.append((end, names, inside))
                names, inside = (frozenset(), True) if only else (names | own, inside)
        yield names, inside


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum; the longest one on ties."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += s
        if total > best or (total == best and total > 0 and i + 1 - start > bounds[1] - bounds[0]):
            best, bounds = total, (start, i + 1)
    return bounds


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, each on a line; empty if no word scores positive.

    A text below names that outweigh a word is left out. It costs less than one word,
    so that an advert never parts an article from its last line, while a menu does part
    it from the few words before. Nothing inside a page's only article costs anything.
    """
    found = tokens(page)
    scores, left_out = [], set()
    for i, ((kind, name, _), (names, in_article)) in enumerate(zip(found, enclosing(found, weights))):
        score = weights.get(name, 0.0)
        if kind == "text":
            score = weights[WORD] * len(name.split())
            if score and weights[WORD] + sum(weights[n] for n in names) < 0:
                left_out.add(i)
                score = LEFT_OUT * weights[WORD]
        scores.append(max(0.0, score) if in_article else score)
    start, end = best_run(scores)
    blocks, block = [], []
    for i in range(start, end):
        kind, name, _ = found[i]
        if kind == "text":
            if i not in left_out:
                block.append(name)
        elif name == "br":
            block.append(" ")
        elif name in BLOCKS:
            blocks.append(block)
            block = []
    blocks.append(block)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weights of words, tags and the names around words, from pages with one marked article.

    The weight of a word is the log-odds of words against tags inside articles compared with
    outside, and never below 0.1. A tag that articles hold costs as much as it is rarer
    there, up to half a word; other tags cost nothing, as articles without them say
    nothing about them. A name that held at least twice as many words
    outside articles as inside costs each word below it the log of that ratio. Marked
    articles include their adverts and forms, so words below surrounding names count as
    outside there too. Without pages, words count 1 and only the surrounding names cost.
    """
    inside, outside = Counter(), Counter()
    words_in, words_out = Counter(), Counter()
    surrounding = {f"in:{n}" for n in SURROUNDING} | {f"in:.{n}" for n in SURROUNDING_NAMES}
    for page in pages:
        found = tokens(page)
        outer: frozenset[str] = frozenset()
        for (kind, name, _), (names, in_article) in zip(found, enclosing(found)):
            article = in_article and surrounding.isdisjoint(names)
            n = len(name.split()) if kind == "text" else 1
            if kind == "text" or name != "article":
                (inside if article else outside)[WORD if kind == "text" else name] += n
            if not in_article:
                outer = names
            if kind == "text":
                (words_in if article else words_out).update(dict.fromkeys(names | outer if article else names, n))
    n_in, n_out = sum(inside.values()) + 1, sum(outside.values()) + 1

    def odds(name: str) -> float:
        return math.log((inside[name] + 0.5) / n_in) - math.log((outside[name] + 0.5) / n_out)

    word = max(odds(WORD), 0.1) if inside else 1.0
    weights = {name: min(0.0, max(-word / 2, odds(name))) for name in inside}
    for name in surrounding | words_out.keys():
        prior = PRIOR_WORDS if name in surrounding else 0
        weight = math.log((words_in[name] + 10) / (words_out[name] + prior + 10))
        if weight <= -math.log(2):
            weights[name] = max(FOREIGN, weight)
    return weights | {WORD: word}


def fit_weights(pages: DataFrame, sample: int = 500) -> dict[str, float]:
    """Weights from at most ``sample`` pages with exactly one marked article.

    Pages over 100,000 characters are not learned from, which bounds the sample. The
    pages are chosen by hashes alone, so that tasks send no more than those; copies
    of a page count once.
    """
    marked = pages.filter((F.char_length("html") < 100_000)
                          & (F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1))
    hashed = marked.select("html", F.xxhash64("html").alias("hash"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(sample)
    rows = (hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("html").alias("html"))
            .orderBy("hash").collect())
    return learn_weights([r.html for r in rows])


def extract_main_text(html_column: Column, weights: dict[str, float]) -> Column:
    """Main text of a page; a NULL page counts as empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.fillna("").map(lambda page: main_text(page, weights))

    return extract(html_column)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the main text of each row's ``html``.

    Every page is read whole. A column of the same name is replaced; repeated rows
    get equal texts; an empty table stays empty.
    """
    return pages.withColumn(name, extract_main_text(F.col("html"), fit_weights(pages)))
