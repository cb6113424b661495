"""Main text of pages. All pages are made up for the tests."""

from itertools import combinations

from gridpulse.llm import page_text
from gridpulse.llm.page_text import ARTICLE, FURNITURE, OPEN

SCHEMA = "page_id long, url string, html string, text string, host string, page string, gone string, lines int"


def texts(spark, pages):
    found = page_text.main_text(spark.createDataFrame([(*p, *[None] * 5) for p in pages], SCHEMA)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return sorted((r.page_id is None, r.page_id, r.text) for r in found)


def test_markup_settles_lines():
    html = """<!DOCTYPE html><title>No text</title><style>p{}</style><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li><a href=/a>One</a><li>Two</ul></nav><div class="topAd"><p>Buy</div><!-- <p>hidden</p> -->
    <article><header><h1>Head&shy;line &amp; &#233;</h1></header><p>First <b>bold<br>line&nbsp; end<p>Second<div id="comments"><p>I agree</div>
    <ul><li>x<li>y</ul><script>var t = "</p>";</script><form>Name <input></form></article>
    <div>Left <span class="share">Tell others</span> right</div><div hidden>unseen</div><footer>&copy; us</footer></body> tail"""
    kinds = {}
    for line, kind in page_text.text_lines(html):
        kinds.setdefault(kind, []).append(line)
    assert kinds[ARTICLE] == ["Head\xadline & é", "First bold line end", "Second", "x", "y"]
    assert kinds[OPEN] == ["Left", "right", "tail"]
    assert kinds[FURNITURE] == ["Site", "One", "Two", "Buy", "I agree", "Name", "Tell others", "unseen", "© us"]


def test_broken_markup():
    assert page_text.text_lines(None) == page_text.text_lines("") == page_text.text_lines("<!-- open <p>x") == []
    assert page_text.text_lines("a < b </p></div> c <a href='x") == [("a < b", OPEN), ("c", OPEN)]
    assert page_text.text_lines("<div>" * 50_000 + "deep") == [("deep", OPEN)]
    assert len(page_text.text_lines('<a "' * 50_000)) <= 1


def test_common_lines_are_a_longest_common_subsequence():
    def brute(a, b):
        for n in range(min(len(a), len(b)), -1, -1):
            if {tuple(c) for c in combinations(a, n)} & {tuple(c) for c in combinations(b, n)}:
                return n

    for a, b in [("abcdef", "xbdcfe"), ("", "ab"), ("abc", "abc"), ("gacbd", "abcdg"), ("xxy", "xyx")]:
        i, j = page_text.common_lines(list(a), list(b))
        assert [a[k] for k in i] == [b[k] for k in j] and i == sorted(i) and j == sorted(j) and len(i) == brute(a, b)


def unmarked(own, section="News"):
    return f"<div>Home</div><div>{section}</div><div>{own}</div><p>More of {own}</p><div>Write to us</div>"


def test_lines_of_the_nearest_page_go(spark):
    pages = [(i, f"https://one.example/{s}/{i}", unmarked(f"Story {i} of {s}", s)) for i, s in enumerate(["a", "a", "b", "b", "b"])]
    pages.append((9, "http://alone.example/", unmarked("Only page")))
    want = [(False, i, f"Story {i} of {s}\n\nMore of Story {i} of {s}") for i, s in enumerate(["a", "a", "b", "b", "b"])]
    assert texts(spark, pages) == [*want, (False, 9, "Home\n\nNews\n\nOnly page\n\nMore of Only page\n\nWrite to us")]


def test_passages_shared_by_articles_and_copies_stay(spark):
    article = "<div>Home</div><article><p>The same words</p></article>"
    pages = [(i, f"https://two.example/{i}", article + f"<p>{i}</p>") for i in range(3)]
    assert [t for _, _, t in texts(spark, pages)] == [f"The same words\n\n{i}" for i in range(3)]
    copies = [(i, f"https://three.example/{i}", unmarked("One story " * 20) + " " * i) for i in range(3)]
    assert all("One story" in t for _, _, t in texts(spark, copies))


def test_odd_pages(spark):
    assert texts(spark, []) == []
    long = "<p>" + "word " * 200_000 + "</p>"
    pages = [(1, None, None), (1, None, None), (2, "no address", "<p>x"), (None, "https://x.example/1", ""), (3, "https://x.example/2", long)]
    assert texts(spark, pages) == [(False, 1, ""), (False, 1, ""), (False, 2, "x"), (False, 3, ("word " * 200_000).strip()), (True, None, "")]
