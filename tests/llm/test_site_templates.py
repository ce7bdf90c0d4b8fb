"""The pages and reader comments in this file are synthetic test data."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries
from tabvote.llm.html_outline import outline
from tabvote.llm.site_templates import extract_main_text
from tests.llm.corpora import generate_text
from tests.support import create_df, read_table, collect_rows

SCHEMA = "page_id long, url string, html string, host int, blocks int, text int"


def extract_main_text_rows(spark, pages: list[tuple]) -> list[tuple]:
    return collect_rows(
        extract_main_text(
            create_df(spark, SCHEMA, *(page + (1, 2, 3) for page in pages))
        )
    )


def make_non_semantic_page(body: str, page_id: int) -> str:
    return (
        f'<div><div class="x{page_id}"><b>Acme</b> Daily</div><div><p>{body}</div>'
        f"<table><tr><td>Open on weekdays<td>Call us</table></div>"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&#x41;",
            ["ab c d", "<e> &amp; éA"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p>a<script>1</script>b',
            ["ab"],
        ),
        (
            "<div>out</div><article><header><h1>T</h1>By me</header>in<aside>s</aside>end</article>",
            ["T", "in", "end"],
        ),
        (
            '<main>a<div id="userComments"><article>me too</article></div><form>f</form></main>b',
            ["a"],
        ),
        (
            '<header>h</header><div class="top-ad">x</div><div class="has-sidebar read">a</div><p hidden>b',
            ["a"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <a href="/b">Blog</a><li>See <a href="/c">this</a></ul>',
            ["See this"],
        ),
        ('<p class="ad"><b>x<p>a</i></div><li class="ad">y<li>b', ["a", "b"]),
        ("<![bogus[ x ]]><p>a < b</p>tail &am", ["a < b", "tail &am"]),
        (
            "<form>f<main><article>a<article>me too</article></article></main></form>",
            ["a"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "text",
        "scripts",
        "article",
        "comments",
        "names",
        "menus",
        "unclosed",
        "broken",
        "wrapped",
        "deep",
    ],
)
def test_outline_extracts_text_blocks(page, blocks):
    assert outline(page).blocks == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/!&#;[]-= "x1',
                "<p>",
                "</p>",
                "<li>",
                "<b>",
                "</b>",
                "<div>",
                "</div>",
                "</>",
            ]
        )
    )
)
def test_outline_handles_arbitrary_markup(fragments):
    blocks, subtrees = outline("".join(fragments))
    assert all(0 <= subtree.first <= subtree.last < len(blocks) for subtree in subtrees)


def test_template_is_removed_only_on_host_that_repeats_it(spark, as_if_large):
    urls = [
        "https://Acme.example/a",
        "http://acme.example:8080/b?c",
        "//me@acme.example",
        "acme.example#top",
    ]
    urls += ["https://other.example/a", None, None, None]
    pages = [
        (page_id, url, make_non_semantic_page(generate_text(9, page_id), page_id))
        for page_id, url in enumerate(urls)
    ]
    for page_id, _, text, n_template_blocks in extract_main_text_rows(spark, pages):
        full_text = f"Acme Daily {generate_text(9, page_id)} Open on weekdays Call us"
        assert (text, n_template_blocks) == (
            (generate_text(9, page_id), 3) if page_id < 4 else (full_text, 0)
        )


def test_preserves_shared_quotes_and_duplicated_articles(spark):
    bodies = [
        f"{generate_text(9, i)}{'<p>A popular quote.' * (i % 2)}" for i in range(10)
    ]
    bodies += bodies[:1] * 50
    pages = [
        (i, f"//a.example/{i}", f"<article><p>{body}<p>Follow us!</article>")
        for i, body in enumerate(bodies)
    ]
    assert [row[2] for row in sorted(extract_main_text_rows(spark, pages))] == [
        body.replace("<p>", " ") for body in bodies
    ]


def test_removes_template_per_layout_and_preserves_shared_quotes(spark):
    bodies = [
        f"{generate_text(30, i)}{'<p>A popular quote.' * (i % 2)}" for i in range(20)
    ]
    pages = [
        (
            i,
            "//a.example",
            f"<div>Banner of layout {i % 4}</div><div><p>{body}</div><div>Small print</div>",
        )
        for i, body in enumerate(bodies)
    ]
    assert [row[2] for row in sorted(extract_main_text_rows(spark, pages))] == [
        body.replace("<p>", " ") for body in bodies
    ]


def test_removes_section_banners_on_host_with_many_sections(spark, as_if_large):
    bodies = [
        f"{generate_text(30, i)}{'<p>A popular quote.' * (i % 2)}" for i in range(1200)
    ]
    pages = [
        (
            i,
            "//a.example",
            f"<div>Banner of section {i % 12}</div><div><p>{body}</div><div>Small print</div>",
        )
        for i, body in enumerate(bodies)
    ]
    assert [row[2] for row in sorted(extract_main_text_rows(spark, pages))] == [
        body.replace("<p>", " ") for body in bodies
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(200_000, 1)
    pages = [
        (1, "u", None),
        (2, "", ""),
        (None, None, "plain"),
        *[(3, "u", "<p>x")] * 5,
        (3, "::", f"<p>{long_text}"),
    ]
    texts = ["", "", "plain", *"xxxxx", long_text]
    assert Counter(extract_main_text_rows(spark, pages)) == Counter(
        (*page[:2], text, 0) for page, text in zip(pages, texts)
    )
    assert extract_main_text_rows(spark, []) == []


def test_page_texts_query_returns_article_text(spark, medium):
    expected = []
    for page_id, url, page in collect_rows(read_table(medium, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        row[:4] for row in collect_rows(queries.page_texts(spark, medium))
    ) == sorted(expected)
