"""Main text of made-up web pages."""

from __future__ import annotations

from lodestream.llm import html_text
from lodestream.llm.page_tree import match_trees, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu {0}</a></ul></nav><div class="top"><p>Welcome to our site</p></div>
<!-- <p>no</p> --><div class="ad">Buy {0}</div><{1}><h1>Head &amp; {0}</h1><p><b>First <i>li</i>ne<br><p>Second
 line {0} &#233;&nbsp;x</p><aside>No</aside><ul><li>one<li>two</ul></{1}><div id="comments"><p>Me too</p></div>
<form>Mail <input> </form><footer>&copy; {0}</footer></body></html>"""


def article(n: int) -> str:
    return f"Head & {n}\nFirst line\nSecond line {n} é x\none\ntwo"


def extracted(spark, rows: list[tuple]) -> dict:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    return {r["page_id"]: (r["url"], r["text"]) for r in html_text.extract_text(pages).collect()}


def test_articles_without_the_wrapper(spark):
    rows = [(i, f"https://Site.example/{i}?x", PAGE.format(i, "article" if i % 2 else "div"), "t", "h") for i in range(12)]
    assert {i: text for i, (_, text) in extracted(spark, rows).items()} == {i: article(i) for i in range(12)}


def test_long_pages_without_the_wrapper(spark):
    # Half of the pages are far longer than the others; one common line moves about.
    def lines(i: int) -> list[str]:
        out = [f"Line {i} {k}" for k in range(4000 + i if i % 2 else 3 + i)]
        return [*out[:i % 3 + 1], "Salt", *out[i % 3 + 1:]]

    def page(i: int) -> str:
        parts = [f"<h2>{x}</h2>" if i % 4 > 1 and k % 5 == 2 else f"<p>{x}</p>" for k, x in enumerate(lines(i))]
        return f"<div><ul><li>Start<li>Shop</ul></div><p>Welcome</p>{''.join(parts)}<p>Legal text</p>"

    rows = [(i, f"http://long.example/{i}", page(i), None, None) for i in range(12)]
    assert {i: text.split("\n") for i, (_, text) in extracted(spark, rows).items()} == {i: lines(i) for i in range(12)}


def test_odd_pages(spark):
    cases = {"": "", "plain < text": "plain < text", "<p>a<p>b": "a\nb", "<article>cut off <b": "cut off",
             "<script>never closed": "", "<p title='a>b'>x</p>": "x", "<div>a<span class=ad>b</span>c</div>": "a\nc",
             "<body class='has-sidebar'><div class=with-sidebar><article>x</article></div><nav>n</nav></body>": "x",
             "<p title=Bob's>x</p><p>it's</p>": "x\nit's", "<p title = 'a>b' class=\"c>\">x</p>": "x"}
    rows = [(i, None, source, None, None) for i, source in enumerate(cases)] + [(99, "u", None, None, None)]
    got = extracted(spark, rows)
    assert [got[i][1] for i in range(len(cases))] == list(cases.values())
    assert got[99] == ("u", "")
    assert extracted(spark, []) == {}


def test_repeated_articles_of_a_host_stay(spark):
    rows = [(i, "http://copies.example/", PAGE.format(1, "article"), None, None) for i in range(9)]
    assert {text for _, text in extracted(spark, rows).values()} == {article(1)}


def test_simple_tree_matching():
    leaf = lambda tag: (tag, ())
    a, b = ("x", (leaf("p"), ("d", (leaf("p"),)), leaf("q"))), ("x", (("d", (leaf("p"), leaf("p"))), leaf("q")))
    assert match_trees(a, b) == ((0, 0), (2, 1), (3, 3), (4, 4)) or len(match_trees(a, b)) == 4
    assert match_trees(a, leaf("y")) == ()


def test_long_trees_are_matched_whole():
    leaf = lambda tag: (tag, ())
    a = ("x", tuple(leaf("hpq"[i * i % 7 % 3]) for i in range(3000)))
    b = ("x", (leaf("u"), *a[1][:1000], leaf("v"), *a[1][1500:], leaf("w")))
    assert len(match_trees(a, b)) == len(match_trees(a, b, True)) == 2501


def test_very_deep_pages(spark):
    rows = [(i, "http://deep.example/", "<div>" * 3000 + f"text {i}", None, None) for i in range(6)]
    assert extracted(spark, rows)[5][1] == "text 5"


def test_long_flat_page_is_read_whole():
    blocks, _ = read_page("<p>x</p>" * 20_000)
    assert len(blocks) == 20_000
