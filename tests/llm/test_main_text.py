import itertools
import random
import time

from ledgerlake.llm.main_text import best_run, learn_weights, main_text, with_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies to track every step you take here</div>
<article><h1>The  title &amp; more</h1><p>First <b>bold</b>&nbsp;words<br>go on.<p>Second &lt;p&gt;
paragraph</p><div class="ad">Buy this now</div><table><tr><td>cell</td></tr></table></article>
<section id="comments"><p>A reader says a lot of things about this page in many words</p></section>
<form><p>Your name</p></form><footer>&copy; someone</footer></body></html>"""
TEXT = "The title & more\nFirst bold words go on.\nSecond <p> paragraph\ncell"


def test_article_without_its_surroundings():
    assert main_text(PAGE, learn_weights([PAGE])) == TEXT
    assert main_text(PAGE, learn_weights([])) == TEXT


def test_class_names_count_as_a_whole():
    for opening in ('<div class="content has-sidebar"><article>', '<div class="post share-enabled">',
                    '<div class="sidebar"><article>', '<body class="search"><article class="comment">'):
        assert main_text(f"{opening}<p>Some words</p>", learn_weights([])) == "Some words"
        ends = "".join(f"</{part.split()[0].strip('<>')}>" for part in reversed(opening.split("><")))
        assert main_text(f"{opening}<p>Some words</p>{ends}", learn_weights([])) == "Some words"
    comments = "<p>Text</p><section class='comments'><article>One</article><article>Two</article></section>"
    assert main_text(comments, learn_weights([])) == "Text"


def test_learned_weights_decide_what_stays():
    """A class that labelled pages use outside articles only is left out elsewhere, at the edge and inside."""
    labelled = ["<div class='zone wrap'><div class='teaser'>" + "buy " * 30 + "</div><article class='zone'><p>"
                + "word " * 200 + "</article></div>"] * 3
    page = ("<div class='wrap'><p class='teaser'>Before</p><p>First words</p><p class='teaser'>Between</p>"
            "<p>Last words</p></div>")
    assert main_text(page, learn_weights(labelled)) == "First words\nLast words"
    assert main_text(page, learn_weights([])) == "Before\nFirst words\nBetween\nLast words"
    menu = "<p>Skip this</p><nav>" + "<a>Link</a>" * 5 + "</nav><p>First words of an article</p><nav>Menu</nav>End"
    assert main_text(menu, learn_weights([])) == "First words of an article\nEnd"
    split = "<p>One two three</p><hr><p>Four</p>"
    assert main_text(split, learn_weights([]) | {"hr": -2.0}) == "One two three"


def test_broken_markup_takes_linear_time():
    weights = learn_weights([])
    started = time.monotonic()
    for page in ("<div " + "a" * 1_000_000, "<a " * 300_000, "<a b='" * 150_000, "<!" * 500_000,
                 "".join(f"<i id=n{i}>" for i in range(40_000)) + "</i>" * 40_000):
        assert main_text("<p>Text</p>" + page, weights) == "Text"
    assert time.monotonic() - started < 30


def test_best_run_equals_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 9))]
        start, end = best_run(scores)
        want = max((sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=0)
        assert sum(scores[start:end]) == max(want, 0)


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain words", None), (3, "plain words", None),
            (4, "<nav>menu <p>never closed but <div", "x"), (5, "<p>" + "long " * 40000 + "</p>", "x"),
            (6, "<!-- open comment", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((r.page_id, r.text) for r in with_main_text(pages).collect())
    assert [t for _, t in got[:4]] == ["", "", "plain words", "plain words"]
    assert got[5][1] == ("long " * 40000).strip() and got[6][1] == ""
    assert with_main_text(pages.limit(0)).count() == 0
