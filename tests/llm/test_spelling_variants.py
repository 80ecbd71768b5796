import random
import re
from collections import Counter

from ledgerlake.llm import spelling_variants as sv
from tests.llm.test_fm_index import differ_by_one

SCHEMA = "doc_id long, text string, word string, n long, root string"


def _brute_force(texts):
    runs = [re.sub("[A-Z]+", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    count = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in count if differ_by_one(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: vs[0] if vs and count[vs[0]] >= 2 * count[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def _check(spark, texts):
    got = sv.spelling_variants(spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == _brute_force(texts)
    return {r.word: r for r in got}


def test_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(sv, "SHARD_WORDS", 40)
    monkeypatch.setattr(sv, "SEARCHED", 30)
    rng = random.Random(1)
    words = ["".join(rng.choices("abÉéÿ", k=rng.randint(4, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=range(1, 301), k=200)) for _ in range(40)]
    assert len(_check(spark, texts)) > 200


def test_chains_end_at_the_most_frequent_form(spark):
    texts = ["letter " * 100 + "lettr " * 40 + "lettrs " * 12 + "letrs " * 4, "LETTER, lettre; Lettre lettre", None, "", "a1b2 abcd",
             "onełmore ××××× " * 3, "x" * 100_000]
    got = _check(spark, texts)
    assert got["letrs"].root == "letter" and got["letrs"].form == "lettrs"


def test_long_words_and_no_rows(spark):
    _check(spark, ["ab" * 1500 + " " + "ab" * 1499 + "a " + "ba" * 1500] * 3)
    assert _check(spark, []) == {}
