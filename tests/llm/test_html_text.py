"""Tests for HTML text extraction. All markup is synthetic, and much is intentionally malformed."""

import random
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storecast.llm import queries
from storecast.llm.html_text import extract_text, render_page
from storecast.operators.frames import literal_table
from tests.llm.corpus import random_text


def text_of(html):
    return render_page(html)["text"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>Title</h1><p>one\n  two</p><div>a</div><div>b</div>",
            "Title\n\none two\n\na\nb",
        ),
        ("<p>un<b>broken</b> <i> word </i> s", "unbroken word s"),
        ("<div><div><p></p><p>x</p></div></div><p>y", "x\n\ny"),
        ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
        ("<p>x<pre>\n  a  b\r\n\n    c</pre>y", "x\n\n  a  b\n\n    c\n\ny"),
        (
            "<span style='display: block'>a</span>b<p style='display:inline'>c</p>",
            "a\nbc",
        ),
        ("&lt;p&gt; &amp; &copy; &#x41; 1 < 2", "<p> & © A 1 < 2"),
        ("say<blockquote>a<br>b</blockquote>", "say\n\n  a\n  b"),
        ("<dl><dt>term<dd>sense<dt>next</dl>", "term\n  sense\nnext"),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>", "- a\n  - b\n  - c\n- d\n  e"),
        (
            "<ol start=9><li>a<li>b<br>c<li value=3>d<li>e</ol>",
            "9. a\n10. b\n    c\n3. d\n4. e",
        ),
    ],
)
def test_preserves_block_and_list_layout(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<head><title>t</title><meta charset=x><p>body", "body"),
        ("<p hidden>gone<p>shown", "shown"),
        ("<p hidden>gone<ul><li hidden>gone<li>shown</ul>", "- shown"),
        ("<h1 hidden>gone<h2>shown</h1>after", "shown\n\nafter"),
        ("<b><p>one</b> line</p>", "one line"),
        ("<a hidden><div>gone</a></div>shown", "shown"),
        ("a</p>b</div></span>c</body></html>d", "a\n\nbcd"),
        ("<td>no</td> <tr>table", "no table"),
        ("<table><td hidden>gone<td>a<tr><td>b</table>after", "a\nb\n\nafter"),
        ("<table>stray<caption>cap<tr><td>a</table>", "stray\ncap\na"),
        ("<table><form><div><tr><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
        (
            "<textarea>x  <b>&amp;</textarea>end<a href='never closed>gone",
            "x  <b>&\n\nend",
        ),
    ],
)
def test_infers_omitted_tags(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(
    "hidden",
    [
        "<script>var t = '</p>x';</script>",
        "<![odd]><![CDATA[x]]><?x y?></ x><!--><i title='>' x = \"<p>\"hidden>x</I>",
        '<script src="a.js"/>var secret = 1;</script>',
        "<svg></svg><script src=/js/>var secret = '<p>';</script><style/>p { margin: 0 }</style>",
        "<svg><script/><style/><foreignObject><script/>secret</script></foreignObject></svg>",
        "<style>p { margin: 0 }</style><!-- x -->",
        "<template><p>x</template><noscript><div>x</noscript>",
        "<span STYLE='color: red; Display : NONE !important'>x<b>x</b></span>",
        "<span style='visibility:hidden'>x<b>x</b></span>",
        "<svg><title>x</title><path/><desc>x</desc></svg><img alt=x><input value=x>",
    ],
)
def test_excludes_hidden_content(hidden):
    assert text_of(f"a{hidden}b") == "ab"


def test_keeps_visible_children_of_hidden_elements():
    assert (
        text_of("<i style='visibility:hidden'>x<b style='visibility:visible'>a</b></i>")
        == "a"
    )
    assert (
        text_of("<details><summary>a</summary>x<p>x</details><dialog>x</dialog>") == "a"
    )
    assert text_of("<details open><summary>a</summary>b</details>") == "a\nb"


def test_aligns_table_cells():
    html = """<table><thead><tr><th>Item<th>Qty<th>Note<tbody>
        <tr><td rowspan=2>Long name<td>1<td>two<br>lines
        <tr><td>東京都<td>wide
        <tr><td colspan=2>both<td><table><td>in<td>ner</table></table>"""
    assert text_of(html).split("\n") == [
        "Item       Qty     Note",
        "Long name  1       two",
        "                   lines",
        "           東京都  wide",
        "both               in  ner",
    ]


@pytest.mark.parametrize("width", [90, 5000])
def test_columns_stay_aligned_with_very_wide_cell(width):
    html = f"<table><tr><td>{'x' * width}<td>one<td>!<tr><td>y<td>two<td>!</table>"
    assert [line.index("!") for line in text_of(html).split("\n")] == [width + 7] * 2


@pytest.mark.parametrize("wrapper", ["<div>", "<b>", "<table><tr><td>"])
def test_deep_nesting_does_not_change_layout(wrapper):
    prefix = "<style>.top .ad {display: none}</style><section class=top>"
    body = "<div>one</div>two<pre>a\n  b</pre><table><tr><td>c<td>d</table><i class=ad>x</i><li>e"
    assert (
        text_of(prefix + wrapper * 5000 + body) == "one\ntwo\n\na\n  b\n\nc  d\n\n- e"
    )


def random_block(rng, depth, in_list=False):
    """Return a random HTML block, its expected text lines, and whether blank lines surround it."""
    tag = rng.choice(
        ["p", "div", "ol", "blockquote", "table"] if depth else ["p", "div"]
    )
    if tag in ("p", "div"):
        first = random_text(rng, 2)
        second = random_text(rng, 1)
        html = f"<{tag}>\n{first} <b hidden>x</b> <i>{second}</i></{tag}>"
        return html, [f"{first} {second}"], tag == "p"
    if tag == "table":
        rows = [[random_block(rng, depth - 1) for _ in range(2)] for _ in range(2)]
        width = 2 + max(len(line) for left, _ in rows for line in left[1])
        pairs = (
            pair for a, b in rows for pair in zip_longest(a[1], b[1], fillvalue="")
        )
        html = "".join(f"<tr><td>{left[0]}<td>{right[0]}" for left, right in rows)
        return (
            f"<table>{html}</table>",
            [(a.ljust(width) + b).rstrip() for a, b in pairs],
            True,
        )
    html, lines, has_margin = random_block(rng, depth - 1, in_list or tag == "ol")
    lines = [*[""] * has_margin, *lines, *[""] * has_margin, "end"]
    if tag == "ol":
        indented = [line and f"   {line}" for line in lines]
        return (
            f"<ol><li>top{html}end<li>last</ol>",
            ["1. top", *indented, "2. last"],
            not in_list,
        )
    indented = [line and f"  {line}" for line in ["top", *lines]]
    return f"<blockquote>top{html}end</blockquote>", indented, True


def test_page_texts_query_matches_expected_layout_of_generated_pages(spark, tmp_path):
    rng = random.Random(1)
    blocks = [random_block(rng, depth=4) for _ in range(300)]
    rows = [(page_id, None, html) for page_id, (html, *_) in enumerate(blocks)]
    pages_df = literal_table(spark, rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    texts = [
        row.text for row in sorted(queries.page_texts(spark, str(tmp_path)).collect())
    ]
    assert texts == ["\n".join(lines) for _, lines, _ in blocks]


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_deep_nesting_keeps_visible_words_and_excludes_hidden_ones(opening):
    html = "".join(f"{opening} w{i} <s hidden>x</s>" for i in range(3000))
    assert text_of(html).replace("-", "").split() == [f"w{i}" for i in range(3000)]


@pytest.mark.parametrize("piece", ['<p b="', "<!--", "<![", "<a ", "<script>"])
def test_skips_unterminated_markup_in_single_pass(piece):
    assert (
        text_of(f"kept&#{'9' * 5000};" + piece * 200_000)
        == "kept\N{REPLACEMENT CHARACTER}"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;='\" \n", "</", "p", "table", "td", "svg", "title"]
        )
    )
)
def test_renders_arbitrary_input_without_error(fragments):
    assert isinstance(text_of("".join(fragments)), str)


TAGS = "p div b a h1 h2 ul li dl dd table tbody tr td th caption pre br form select option".split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_tag_soup_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{bracket}{tag}> w{i} " for i, (bracket, tag) in enumerate(tags))
    words = text_of(html).replace("-", "").split()
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


def test_extract_text_handles_null_empty_long_and_duplicate_pages(spark):
    long_page = "<p>word " * 50_000
    titled_row = (None, "<title> A  b </title>c", None)
    rows = [(1, None, "x"), (2, "", "x"), titled_row, (4, long_page, ""), titled_row]
    pages_df = literal_table(spark, rows, "page_id bigint, html string, text string")
    assert extract_text(pages_df).select("title", "text").collect() == [
        (None, None),
        (None, ""),
        ("A b", "c"),
        (None, "\n\n".join(["word"] * 50_000)),
        ("A b", "c"),
    ]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_supplied_pages_have_text_and_no_markup(spark, supplied_dir):
    rows = queries.page_texts(spark, supplied_dir).collect()
    assert len(rows) == queries.read(spark, supplied_dir, "pages").count()
    assert all(row.text and "</" not in row.text for row in rows)
