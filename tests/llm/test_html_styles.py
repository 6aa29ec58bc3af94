"""Tests for CSS handling. All markup and styles are synthetic; some are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm.html_text import extract_text, render_page
from storecast.operators.frames import literal_table

BODY_HTML = (
    "<body><div id=top class='menu wide'>a <p class=note>b <i lang=de>c</i></p></div>"
    "<p class='note md:off'>d</p>"
)


def get_visible_chars(html):
    return "".join(render_page(html)["text"].split())


@pytest.mark.parametrize(
    ("css", "left"),
    [
        (".note {display: none}", "a"),
        ("#top{color:red;DISPLAY:NONE;}", "d"),
        ("I, .absent {display:none}", "abd"),
        (".Note, .menu.narrow, span.menu {display:none}", "abcd"),
        ("div.wide.menu {display:none}", "d"),
        (".menu i {display:none}", "abd"),
        (".menu > i {display:none}", "abcd"),
        ("body > .note, body>*>p>i {display:none}", "ab"),
        ("[lang='de'] {display:none} [id=other], [title] {display:none}", "abd"),
        (r".md\:off {display:none}", "abc"),
        (".menu {visibility:hidden} i {visibility:visible}", "cd"),
        (
            "@import 'x.css'; /* p {display:none} */ a {content:'}'} i {display:none",
            "abd",
        ),
        (
            "@media only screen {i {display:none}} @media print {p {display:none}}",
            "abd",
        ),
        ("html, body {display:none; visibility:hidden}", "abcd"),
        ("{display:none} }} p$ {display:none}", "abcd"),
    ],
)
def test_css_rules_hide_matching_elements(css, left):
    assert get_visible_chars(f"<style>{css}</style>{BODY_HTML}") == left
    assert (
        get_visible_chars(f"{BODY_HTML.removeprefix('<body>')}<style>{css}</style>")
        == left
    )


@pytest.mark.parametrize(
    ("css", "inline", "left"),
    [
        (".x {display:none} .y {display:block}", "", "a"),
        (".y {display:block} .x {display:none}", "", ""),
        ("#z {display:block} p.x.y {display:none}", "", "a"),
        (".x {display:none} p {display:block}", "", ""),
        ("#z {display:none}", "display:block", "a"),
        ("p {display:none !important}", "display:block", ""),
        ("#z {display:none !important}", "display:block!important", "a"),
    ],
)
def test_cascade_precedence_is_importance_inline_specificity_then_order(
    css, inline, left
):
    assert (
        get_visible_chars(f"<style>{css}</style><p id=z class='x y' style='{inline}'>a")
        == left
    )


@pytest.mark.parametrize(
    ("css", "left"),
    [
        ("p:not(.a, i), i:hover, div + p, [lang^=d] {display:none}", "abcd"),
        ("@media (max-width: 600px) {p {display:none}}", "abcd"),
        ("p {display:none} @media (min-width: 600px) {.menu p {display:block}}", "abc"),
        ("p {display:none} .menu p:first-child {display:block}", "abc"),
        (
            "p {display:none} p::after {display:block} @media print {p {display:block}}",
            "a",
        ),
    ],
)
def test_conditional_or_unsupported_rules_can_show_but_never_hide_text(css, left):
    assert get_visible_chars(f"<style>{css}</style>{BODY_HTML}") == left


@pytest.mark.parametrize(
    "markup",
    [
        "<!-- <style>%s</style> -->",
        "<script>write('<style>%s</style>')</script>",
        "<template><style>%s</style></template>",
        "<noscript><style>%s</style></noscript>",
        "<style media=print>%s</style>",
    ],
)
def test_ignores_inactive_stylesheets(markup):
    assert get_visible_chars(markup % "p {display:none}" + BODY_HTML) == "abcd"


def test_extract_text_applies_css_rules_in_spark(spark):
    html = "<style>b{display:block} .code{white-space:pre} i{display:none}</style>"
    html += "a<b>b</b><span class=code>c  d</span><i>e</i>"
    pages_df = literal_table(spark, [(html,)], "html string")
    assert extract_text(pages_df).first().text == "a\nb\nc  d"


@pytest.mark.parametrize(
    "piece", ["{", "}", "a ", "(", "(()", "[", "'", "/*", "a,", " ", ";"]
)
def test_parses_large_malformed_css_within_time_limit(piece):
    start_time = time.process_time()
    assert (
        get_visible_chars(f"<style>{piece * 50_000}b{{display:none}}</style><p>x")
        == "x"
    )
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*"{}()[]>+,;:.#*'= \\", "p", "@media", "display:block"]))
)
def test_css_without_hiding_rules_preserves_all_text(fragments):
    assert (
        get_visible_chars(f"<style>{''.join(fragments)}</style>{BODY_HTML}") == "abcd"
    )
