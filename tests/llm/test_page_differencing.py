"""Tests for HTML parsing, line alignment and boilerplate removal on synthetic sites."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinolake.llm.html_lines import read_page
from kinolake.llm.page_differencing import longest_common_subsequence, extract_main_text
from tests.llm.support import make_df
from tests.support import rows_of

lines = st.lists(st.integers(0, 5), max_size=14)


def run_extraction(spark, rows):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return rows_of(extract_main_text(pages_df))


def assert_texts(spark, cases):
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(cases)]
    assert sorted(run_extraction(spark, rows)) == expected


def make_unmarked_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>{body}</div><div><p>Imprint</div>"


@given(lines, lines)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(
        np.array(left, int), np.array(right, int)
    ).tolist()
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#33;\n d<br>e &lt;i&gt; 1 < 2",
            "a &amp; bc! d e <i> 1 < 2",
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><style>x</style><!-- <p> -->a<script>b',
            "a",
        ),
        (
            "<nav>n</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            '<div class="x cookie-bar">c</div><p title="a>b">a<div id=adSlot>d</div><p hidden>h',
            "a",
        ),
        (
            '<p class="read shadow has-sidebar">a</p><ul><li><a href=/>Home</a> | </ul>',
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header><p>a<article>reply</article></article>y",
            "T a",
        ),
        (
            "<h1>T</h1>x<article><p><a href=/>a</a><h2 id=comments>b</h2></article>",
            "T a b",
        ),
        ('<form><div class="sidebar-layout"><main>a</main></div></form>', "a"),
        ('<main>a<div class="comments"><article>reply</article></div></main>', "a"),
        ('<ul><li class="ad">x<li>a</ul><table><tr><td>b<td>c</table>', "a b c"),
        ('<span class="ad"><span>x</span>y</span>a<svg/>b<script src=x />c', "abc"),
        ("&#" + "9" * 5000 + ";a", "\N{REPLACEMENT CHARACTER}a"),
        ("<div>" * 50_000 + "a" + "</i>" * 50_000 + '<p a="' * 50_000, "a"),
    ],
    ids=lambda value: value[:24],
)
def test_read_page_extracts_text_from_markup(markup, text):
    assert " ".join(line.text for line in read_page(markup).lines) == text


def test_removes_boilerplate_per_site_section(spark):
    cases = [
        (f"{scheme}://{host}/{section}/{n}", make_unmarked_page(section, body), body)
        for section in ("news", "shop", "wiki")
        for n, (scheme, host) in enumerate(
            [("http", "a.example"), ("https", "A.example:8080")] * 9
        )
        for body in [f"Story {n} of {section}."]
    ]
    single_page_site = (
        "http://b.example/news/1",
        make_unmarked_page("news", "Own."),
        "Welcome to news Own. Imprint",
    )
    assert_texts(spark, [*cases, single_page_site])


def test_preserves_shared_article_text(spark):
    def make_article(body):
        return f"<article><h1>Notes</h1><p>A motto.<p>{body}</p><div>Print this</div></article>"

    assert_texts(
        spark,
        [
            ("http://a.example/1", make_article("One."), "Notes A motto. One."),
            ("http://a.example/2", make_article("Two."), "Notes A motto. Two."),
            (
                "http://b.example/1",
                make_unmarked_page("b", "A.", "A motto.", "B."),
                "A. A motto. B.",
            ),
            (
                "http://b.example/2",
                make_unmarked_page("b", "C.", "A motto.", "D."),
                "C. A motto. D.",
            ),
            (
                "http://b.example/2?ref=x",
                make_unmarked_page("b", "C.", "A motto.", "D."),
                "C. A motto. D.",
            ),
            ("http://b.example/3", make_unmarked_page("b", "E."), "E."),
        ],
    )


def test_duplicate_pages_are_diffed_against_a_distinct_article_at_any_distance(spark):
    def make_duplicates(url, count, html, text):
        return [(f"{url}?ref={n}", html, text) for n in range(count)]

    body = "The longest line of all revisions."
    revisions = [
        (
            f"http://b.example/1?v={n}",
            f"<title>T</title>{make_unmarked_page('b', body, n)}",
            f"{body} {n}",
        )
        for n in range(20)
    ]
    assert_texts(
        spark,
        [
            ("http://a.example/1", make_unmarked_page("a", "One."), "One."),
            *make_duplicates(
                "http://a.example/2", 600, make_unmarked_page("a", "Two."), "Two."
            ),
            *revisions,
            ("http://b.example/2", make_unmarked_page("b", "Other."), "Other."),
            *make_duplicates(
                "http://c.example/1",
                3,
                make_unmarked_page("c", "A."),
                "Welcome to c A. Imprint",
            ),
            *make_duplicates(
                "http://d.example/x/1", 3, make_unmarked_page("d", "A."), "A."
            ),
            *make_duplicates(
                "http://d.example/y/1", 3, make_unmarked_page("d", "A.", "B."), "A. B."
            ),
            ("http://d.example/y/2", make_unmarked_page("d", "C."), "C."),
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(["é😀"] * 100_000)
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (1, "", "<p>b"),
        (None, "http://a.example", None),
    ]
    rows += [(2, "http://[", ""), (3, "http://a.example/x", f"<p>{long_text}")]
    texts = ["a", "a", "b", "", "", long_text]
    expected = Counter((*row[:2], text, len(text)) for row, text in zip(rows, texts))
    assert run_extraction(spark, rows) == expected
    assert not run_extraction(spark, [])
