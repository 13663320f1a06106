"""Layout of small made-up pages."""

from __future__ import annotations

import time

import pytest

from roadrisk.llm.html_text import page_text, visible_text

PAGES = {
    "<p>One <b>bold</b>text <i> x</i>\n more<p>Two<br>lines": "One boldtext x more\n\nTwo\nlines",
    "<ul><li>a<li>b<ol><li>c</li><li>d</ol><li>e</ul>after": "- a\n- b\n  1. c\n  2. d\n- e\n\nafter",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td colspan=2>both<td>end</table>": "Name       N\nlong name  1\nboth          end",
    "a<div hidden>no<p>no</div><span style='display: none'>no</span><script>'</p>'</script><!-- no -->b": "ab",
    "<pre> keep\n  this </pre>x &lt;b&gt; &amp;amp;": " keep\n  this \n\nx <b> &amp;",
    "<title>no</title>5 < 6 <unclosed": "5 < 6",
    "<textarea>typed <b></textarea><input type=text hidden>": "typed <b>",
    '<a href="/hidden/valley">a</a> <b title="a hidden gem">b</b> <i class="hidden md:block">c</i> <u data-x="display:none">d</u>': "a b c d",
    "a<b HIDDEN=''>no</b><b class=x hidden>no</b><b style=display:none>no</b><b style='color:red; Visibility : hidden'>no</b>b": "ab",
    "<table><tr><td data-note='colspan=3'>a<td>b</table>": "a  b",
    "so <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>.": "so x=2.",
    "a<svg><title/><defs><text>no</text></defs><desc>no<p>no</desc><path d='M0'/><text>Sales</text><text>2024</text><g display=none>no</g></svg>b": "a Sales 2024 b",
    "<svg><defs/><text>a</text><p>b": "a\n\nb",
    "Size <select><option>S<option selected>M<option>L</select>!": "Size M!",
    "<select>no<option disabled>no<option label=One>1</option><optgroup label=no><option>no</select>": "One",
    "a<select multiple><option>b<option hidden>no<option>c</select>d": "a\nb\nc\nd",
    "a<div hidden><select><option>no</select><svg><text>no</text></svg></div>b": "ab",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td rowspan=2 colspan=2>wide<td>x<tr><td>y</table>": "wide    x\n        y",
    "a<dialog>no</dialog><dialog open>yes</dialog>b": "a\nyes\nb",
    "<input type=submit value='Send it'><input type=text value=no> <input type=hidden value=no>": "Send it",
    "a<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</div>b": "a\nyes\nb",
    "<table style='visibility:hidden'><tr><td>no<td style='visibility:visible'>yes</table>": "  yes",
    "<ol start=3><li>c<li>d<li value=9>i<li>j</ol>": "3. c\n4. d\n9. i\n10. j",
    "<ol start=0><li>z</ol>": "0. z",
    "": "", None: "", "<!doctype html>": "", "plain": "plain",
}


@pytest.mark.parametrize("source", PAGES)
def test_layout(source):
    assert visible_text(source) == PAGES[source]


@pytest.mark.parametrize("part", ["<p", "<div>", "<a href=\"", "<td>", "<table>", "<b a='", "<li>", "</p>", "<span><p>", "&", "<!--"])
def test_broken_pages_take_no_long_time(part):
    began = time.process_time()
    visible_text(part * 20_000 + "x")
    assert time.process_time() - began < 10


def test_column(spark):
    pages = spark.createDataFrame([("<p>a",), (None,)], "html string")
    assert [x[0] for x in pages.select(page_text("html")).collect()] == ["a", ""]
