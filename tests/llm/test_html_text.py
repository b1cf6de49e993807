import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlake.llm.html_text import render, extract_visible_text
from tests.support import frame, collect_tuples

LAYOUTS = {
    "<h1>Title</h1><p>One\n  two<p>three<br>four": "Title\n\nOne two\n\nthree\nfour",
    "<div>a</div><div><div>b</div></div>c<b> d </b> <i>e</i>f": "a\nb\nc d ef",
    "<p><b>bold<br><p>next</p>": "bold\n\nnext",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "a</p>b</br>c<hr>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol></ul>": "- a\n- b\n  9. c\n  10. d\n      e",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said": "term\n  meaning\nnext\n\n  said",
    "<pre>\n a  b\n\n c</pre><textarea><b>&lt;</textarea>": " a  b\n\n c\n\n<b><",
    "1 < 2 &amp;&amp; 3&nbsp;&gt; 2 &#x263A; &copy": "1 < 2 && 3 > 2 ☺ ©",
    "<a title='a > b' href=x>link</a><!-- <p>no --><?pi?><!doctype html>": "link",
    "<span style='display: block'>a</span><div style=display:inline>b</div>c": "a\nbc",
    "<table><tr><th>Name<th>N<tr><td>Alexandra<td>7</table>": "Name       N\nAlexandra  7",
    "<table><td colspan=2>wide one<td>x<tr><td>a<td>b<td>c": "wide one  x\na  b      c",
    "<table><td rowspan=2>long<td>a<tr><td>b<br>c": "long  a\n      b\n      c",
    "<table><caption>Cap</caption>stray<tr><td>漢字<td>a<tr><td>x<td>b": "Cap\nstray\n漢字  a\nx     b",
    "<table><td>a<td><table><td>b<td>c</table><td>d</table>e": "a  b  c  d\n\ne",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><style>p {}</style></head>shown",
    "<script>var s = '</p><!--';</script>shown<noscript>x</noscript>",
    "<div hidden><p>x<ul><li>x</div>shown<template><td>x</template>",
    "<p style='color: red; DISPLAY : none !important'>x<p>shown",
    "<p style=visibility:hidden>x<b style=visibility:visible>shown</b></p>",
    "<details><summary>shown</summary>x<p>x</details><dialog>x</dialog>",
    "<svg><defs/><title>x</title><path/></svg>shown<a href='never closed>x",
]


@pytest.mark.parametrize(("html", "text"), LAYOUTS.items())
def test_layout(html, text):
    assert render(html) == text


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_omits_hidden_content(html):
    assert render(html) == "shown"


STYLED_HTML = (
    "<div class='tab'>a</div><div class='tab on' id=Main>b</div><nav class=on>c</nav>"
)
STYLESHEET_CASES = {
    ".tab { display: none }": "c",
    "NAV.on, #Main { color: red; visibility: hidden }": "a",
    ".Tab, #main, p.tab { display: none }": "abc",
    "#Main { display: block } .tab { display: none }": "bc",
    ".on { display: block } .tab { display: none }": "c",
    "div { display: none !important } #Main { display: block }": "c",
    "* { display: none } nav { display: block }": "c",
    ".tab.on { display: block } .tab { display: none }": "bc",
    "div[id] { display: block } div { display: none }": "abc",
    "aside .tab, div[x='1,nav,2'], :not(p, nav, b), :is(:not(b), nav, i) { display: none }": "abc",
    ".tab { display: none } .tab:hover, .tab::after { display: block }": "c",
    "@media print { nav { display: none } } @media screen { .tab { display: none } }": "c",
    ".on{display:none} @media (min-width: 9em) { nav.on{display:block} .tab{display:none} }": "ac",
    ".on { display: none } @media print { .on { display: block } }": "a",
    "@import 'x.css'; /* .tab { display: none } */ } nav { content: '}'; display: none }": "ab",
    "aside { nav { display: none } } { display: none } .tab {": "abc",
}


@pytest.mark.parametrize(("css", "shown"), STYLESHEET_CASES.items())
def test_applies_css_cascade_and_keeps_text_when_ambiguous(css, shown):
    stylesheet = f"<style>{css}</style>"
    assert (
        render(stylesheet + STYLED_HTML)
        == render(STYLED_HTML + stylesheet)
        == "\n".join(shown)
    )


@pytest.mark.parametrize(
    "opening", ["<!--<style>", "<template><style>", "<style media=print>"]
)
def test_ignores_inactive_stylesheets(opening):
    assert render(f"<p>shown</p>{opening}p {{ display: none }}</style>") == "shown"


def test_stylesheets_affect_layout_and_inline_styles_take_precedence():
    stylesheet = "<style>li { display: inline } .code { white-space: pre } i { display: none }</style>"
    page = (
        "<ul><li>a<li>b</ul><div class=code>c  d</div><i style='display: inline'>e</i>"
    )
    assert render(stylesheet + page) == "a b\n\nc  d\ne"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*"{}()[],;:.#*@>'\\ p", "/*", "@media", "display:block"]))
)
def test_stylesheet_without_hiding_rules_preserves_text(css):
    assert render(f"<style>{''.join(css)}</style><p>shown") == "shown"


def test_pathological_stylesheets_render_in_linear_time():
    start_time = time.process_time()
    many_rules = "".join(f".c{n} p {{ display: block }}" for n in range(10_000))
    selectors = [f"{char * 100_000} {{ display: block }}" for char in "([{:a'"]
    for css in (many_rules, "/* " * 50_000, *selectors):
        assert render(f"<style>{css}</style>" + "<p>x" * 3000).count("x") == 3000
    assert time.process_time() - start_time < 20


TAGS = "a b blockquote br caption dd div h1 li ol option p pre select table tbody td th tr ul"
MARKUP = st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS.split()))


@settings(max_examples=500, deadline=None)
@given(st.lists(MARKUP, max_size=40))
def test_renders_text_exactly_once_for_any_tag_sequence(markup):
    text = render(
        "".join(f"<{slash}{tag}>[{n}]" for n, (slash, tag) in enumerate(markup))
    )
    assert all(text.count(f"[{n}]") == 1 for n in range(len(markup)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_keeps_all_text(opening):
    assert render(f"{opening}x " * 1500).count("x") == 1500


def test_pathological_pages_render_in_linear_time_and_space():
    start_time = time.process_time()
    wide_table = (
        "<table><td colspan=999999999>"
        + "x" * 50_000
        + "<td>y"
        + "<tr><td>a<td>b" * 5000
    )
    for html in (
        "<" * 200_000,
        "<!--" * 50_000,
        "<a b='" * 50_000,
        "&#" + "9" * 9000,
        wide_table,
    ):
        assert len(render(html)) <= 10 * len(html)
    assert time.process_time() - start_time < 20


def test_extract_visible_text_handles_edge_cases(spark):
    pages = frame(spark, [(None,), ("",), ("<p>a",), ("<p>a",)], "html string")
    assert collect_tuples(pages.select(extract_visible_text())) == [
        ("",),
        ("",),
        ("a",),
        ("a",),
    ]
