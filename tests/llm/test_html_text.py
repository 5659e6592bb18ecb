"""Rendering of made-up pages with hand-written results."""

import pytest

from tickvault.llm import html_text

PAGES = {
    "<p>One<p>Two <b>bold</b>text<br>next": "One\n\nTwo boldtext\nnext",
    "<div>a</div><div>b</div>c": "a\nb\nc",
    "<ul><li>one<li>two<ol start=3><li>x<li>y</ol></ul>end": "- one\n- two\n  3. x\n  4. y\n\nend",
    "<table><tr><th>Name<th>Price<tr><td>tea<td>12<tr><td>coffee<td>7</table>": "Name    Price\ntea     12\ncoffee  7",
    "<head><title>t</title></head><body>x<script>var a='</p>';</script><style>p{}</style>y": "xy",
    "a<span hidden>b</span><i style='color:red; display: none'>c</i><!-- d --> e&amp;f&nbsp;g": "a e&f\xa0g",
    "<pre>a  b\n  c</pre>d": "a  b\n  c\n\nd",
    "<blockquote>q<p>r</blockquote>s": "  q\n\n  r\n\ns",
    "<dl><dt>t<dd>d<dt>u<dd>e</dl>": "t\n  d\nu\n  e",
    "</p></div>loose<td>cell": "loosecell",
    "<table><td>a<table><td>b<td>c</table><td>d</table>": "a     d\n\nb  c",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head><meta charset=utf-8><style>p{}</style>\n Hello <b>you</b></head>": "Hello you",
    "<p>a<svg/>b<math/>c": "abc",
    "so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds": "so x=2 holds",
    "a<svg><title>t</title><defs><text>d</text></defs>no<g><path d=''/><text>One <tspan>two</tspan></text>"
    "<text/><text>three</text></g></svg>b": "a\nOne two\nthree\nb",
    "<svg><foreignObject><p>in<p>side</foreignObject></svg><svg><path><p>after": "in\n\nside\n\nafter",
    "<p>a<!-- never closed <b>x</b>": "a",
    "a <![if IE]>b<![endif]> c<![ d": "a b c",
    "<p>x</p> tail <a href='y": "x\n\ntail",
    "a < b &amp": "a < b &",
    "<table><tr><td rowspan=2>A<td>B<td rowspan=3>C<tr><td>D<tr><td>E<td>F<tr><td>G<td>H<td>I</table>": "A  B  C\n   D\nE  F\nG  H  I",
    "<table><tr><td colspan=2 rowspan=0>A<td>B<tr><td>C<tr><td>D</table>": "A    B\n     C\n     D",
    "<details>no<summary>More</summary>no</details><details open><summary>Less</summary>yes</details>": "More\nLess\nyes",
    "<div style='visibility:hidden'>no<b style='visibility: visible'>yes<i>too</i></b>no</div>end": "yestoo\nend",
    "": "",
    "plain  text\n here": "plain text here",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert html_text.page_text(html) == PAGES[html]


def test_all_words_of_deep_and_long_pages_stay():
    for tag in ("div", "ul><li", "table><td", "blockquote", "b"):
        text = html_text.page_text("".join(f"<{tag}>w{i} " for i in range(3000)))
        assert text.replace("-", " ").split() == [f"w{i}" for i in range(3000)] or tag == "table><td"
        assert set(text.replace("-", " ").split()) == {f"w{i}" for i in range(3000)}


def test_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "<p>a", ""), (3, "<p>a", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = pages.select("page_id", html_text.visible_text(pages.html).alias("t")).collect()
    assert [tuple(r) for r in found] == [(1, None), (2, ""), (3, "a"), (3, "a")]
    assert pages.limit(0).select(html_text.visible_text(pages.html)).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<a x=\"", "<!--", "</a ", "<![", "<?", "<", "&", "<p", "<table><tr><td>"])
def test_broken_markup_takes_time_in_proportion(part):
    """Half a megabyte of it would take hours if every part were read to the end of the page."""
    for end in ("", ">", '">', "-->"):
        html_text.page_text(part * (500_000 // len(part)) + end)
