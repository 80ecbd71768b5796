import random
import re

from ledgerlake.llm.common import read_table
from ledgerlake.llm.decontamination import LOWER, UPPER, find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))


def plain(text, items):
    """Hit places and item ids by comparing every window."""
    ours, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        n = min(len(theirs), 10)
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(ours) - n + 1):
            if tuple(ours[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return sorted(hit), sorted(found)


def compare(spark, docs, items):
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(documents, benchmark).collect()
    assert len(got) == len(docs)
    by_id = {}
    for r in got:
        by_id.setdefault(r.doc_id, []).append((r.n_words, r.hit_words, r.items))
    for doc_id, text, _ in docs:
        assert (len(words(text)), *plain(text, items)) in by_id[doc_id], doc_id
    return got


def test_equals_comparison_of_every_window(spark):
    rng = random.Random(8)
    def text(n):
        return " ".join(rng.choice(["a", "b", "C", "é", "É1", "d"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 9, 10, 11, 14, 40, 40])]
    items += [(20, None), (21, "..."), (8, items[8][1]), (22, "Unique, short item"), (23, "xyzzy")]
    docs = [(i, text(rng.randint(0, 300)), "x") for i in range(60)]
    for i in range(60, 120):
        item = words(items[rng.randrange(9)][1])
        at = rng.randint(0, max(0, len(item) - 10))
        docs.append((i, f"{text(20)} q {' - '.join(item[at:at + rng.randint(8, 30)]).upper()} z {text(9)}", "x"))
    docs += [(200, None, "x"), (201, "", None), (202, "a unique SHORT item! xyzzy", None),
             (203, "filler " * 30000 + items[7][1], None)] + [(204, items[7][1], "x")] * 3
    compare(spark, docs, items)
    compare(spark, docs, [i for i in items if len(words(i[1])) >= 10])
    assert not any(r.items for r in compare(spark, docs[:5], []))


def test_planted_passages(spark, sf001):
    docs = [(r.doc_id, r.text, None) for r in read_table(spark, sf001, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, sf001, "benchmark").collect()]
    assert any(r.items for r in compare(spark, docs, items))


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert find_contamination(documents, benchmark).count() == 0
