"""Tests for HTML main text extraction. All pages and reader comments here are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import page_diff
from farelake.llm.html_lines import extract_text_lines
from farelake.llm.line_alignment import find_lcs_indices
from farelake.storage.scratch import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import prose, read_sample_rows

HTML_FRAGMENTS = [
    *"<>/='\" &;!-x\n",
    "<p>",
    "</p>",
    "<a",
    "<script>",
    "<!--",
    "<li>",
    "<h1>",
    "<div>",
    "</div>",
    "&#0;",
]

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def create_pages_df(spark, rows):
    df = create_literal_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    return df.withColumns(dict.fromkeys(("host", "path", "text", "lines"), F.lit(0)))


def make_non_semantic_page(template, *paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div>Welcome to {template}</div><div>{body}</div><div><p>Printed by {template}</p></div>"


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
@deterministic_settings
def test_shared_lines_form_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = sorted(find_lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and all(
        left[index] in right_iter for index in indices
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@deterministic_settings
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    lines = extract_text_lines("".join(fragments))
    assert all(line.text and line.text == " ".join(line.text.split()) for line in lines)
    assert set(page_diff.extract_main_lines(lines, {1})) <= {
        line.text for line in lines
    }


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;\n <b>c</b>d < e</p>", ["a &lt; b 😀 cd < e"]),
        (
            "<TITLE>t</TITLE><script>x='</p><p>'</script><!-- <p>no --><p title='a>b'>1<br>2<p>3",
            [*"123"],
        ),
        (
            "<header>h</header><div class=cookie-notice>c</div><p>text</p><form>f</form><p hidden>x",
            ["text"],
        ),
        (
            "<p>teaser<article><header><h1>Title</h1>By me</header><p>text<aside>a</aside></article>",
            ["Title", "text"],
        ),
        (
            "<article><p>text</p><section id='comments'><article><p>First!</article></section></article>",
            ["text"],
        ),
        (
            "<div class='has-sidebar'><h1>Title</h1><div class='post-body'><p>text</div><p>x</div>",
            ["Title", "text"],
        ),
        (
            "<form><main><p>text</p><ul><li><a href=/a/>Home</a><li>item</ul></main></form>",
            ["text", "item"],
        ),
        (
            "<main><header><h1>Title</h1>By me</header><p>text</main><p>legal",
            ["Title", "text"],
        ),
        ("<article><p>text</p><article><p>First!</article></article>", ["text"]),
        (
            "<div>Buy</div><div><h1>T</h1><p>the text<ul><li>item</div><div class=c><p>First!",
            ["T", "the text", "item"],
        ),
        (
            "<div><section><h1>T</h1><p>the text</section><section><p>more</div><p>legal",
            ["T", "the text", "more"],
        ),
        (
            "<div><h1>T</h1><p>a text of some length</div><article><p>Next</article>",
            ["T", "a text of some length"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(13),
)
def test_extracts_article_from_markup_alone(markup, expected):
    assert page_diff.extract_main_lines(extract_text_lines(markup), set()) == expected


def test_removes_template_shared_with_nearest_url(spark):
    urls = [
        "a.example/blog/1",
        "A.example:80/blog/2#top",
        "a.example/shop/1",
        "a.example/shop/2",
        "b.example/blog/3",
    ]
    shared_quote = "Both articles quote this."
    rows = [
        (
            n,
            f"https://{url}",
            make_non_semantic_page(url.split("/")[1], prose(n), shared_quote),
        )
        for n, url in enumerate(urls)
    ]
    duplicate_row = (5, "http://a.example/blog/1?ref=feed", rows[0][2])
    expected = {n: f"{prose(n)}\n{shared_quote}" for n in range(5)}
    expected |= {4: f"Welcome to blog\n{expected[4]}\nPrinted by blog", 5: expected[0]}
    extracted = page_diff.extract_main_text(
        create_pages_df(spark, [*rows, duplicate_row])
    )
    assert_same_rows(extracted.select("page_id", "text"), expected.items())


def test_template_detection_skips_near_duplicate_neighbour():
    page, near_duplicate, other_page = (
        extract_text_lines(f"{make_non_semantic_page('t', prose(n))}Offer {ad}")
        for n, ad in ((1, 1), (1, 2), (2, 3))
    )
    assert page_diff.find_template_lines(
        page, [page_diff.hash_lines(lines) for lines in (near_duplicate, other_page)]
    ) == {0, 2}


def test_neighbours_are_independent_of_host_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    paths = session.range(20).selectExpr(
        "id DIV 18 AS host", "lpad(id, 2, '0') AS path", "array(id) AS hashes"
    )
    neighbours = page_diff.find_neighbour_paths(paths).selectExpr(
        "int(path)", "string(flatten(neighbours.hashes))"
    )
    host_ranges = [range(18)] * 18 + [range(18, 20)] * 2
    assert_same_rows(
        neighbours,
        [
            (n, str([m for m in (n - 1, n + 1) if m in host_ranges[n]]))
            for n in range(20)
        ],
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_article = [prose(n, 10) for n in range(20_000)]
    rows = [
        (1, None, "<p>no address 😀"),
        (1, None, "<p>no address 😀"),
        (None, "", "<p>no id"),
        (2, "::not a url::", None),
        (3, "http://a.example", ""),
        (4, "http://a.example/x", make_non_semantic_page("t", *long_article)),
        (5, "http://a.example/x", make_non_semantic_page("t", "same address")),
        (6, "http://a.example/y", make_non_semantic_page("t", "short")),
    ]
    texts = [
        "no address 😀",
        "no address 😀",
        "no id",
        "",
        "",
        "\n".join(long_article),
        "same address",
        "short",
    ]
    extracted = page_diff.extract_main_text(create_pages_df(spark, rows)).drop(
        "n_shared_lines"
    )
    assert_same_rows(
        extracted, [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, extract_article(markup))
        for page_id, markup in read_sample_rows(sample_dir, "pages", "page_id", "html")
    ]
    assert_same_rows(
        page_diff.html_main_text(spark, sample_dir).select("page_id", "text"), expected
    )
