"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import itertools
import re

import pytest

from lanewise.llm.main_text import extract_main_text, rank_content_paths
from lanewise.llm.page_layout import PageLayout
from lanewise.llm.queries import page_texts
from lanewise.operators import hot_keys
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    pages,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

BOILERPLATE_NOTICE = random_text(0, 80)


def extract_single_page_text(page: str) -> str:
    layout = PageLayout(page)
    container = layout.best_container()
    return layout.text([] if container is None else [container])


def unlabelled_page(page_id: int, article: str) -> str:
    """Build a page with non-semantic class names and a long boilerplate notice shared across pages."""
    return f'<div class="x7"><div class="box n{page_id}"><p>{article}</p></div></div><div class=y><p>{BOILERPLATE_NOTICE}</div>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><h1>A &amp; B</h1><p> one\n <b>t</b>wo&nbsp;&#x1F600;</article>",
            "A & B\none two 😀",
        ),
        ("<p>&lt;p&gt; 1 < 2", "<p> 1 < 2"),
        (
            '<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">kept',
            "kept",
        ),
        (
            "<article><p><b>open<br><p>next</p><ul><li>a<li><a href=x>b</a></ul></article><footer>no",
            "open\nnext\na\nb",
        ),
        (
            "<article><header><h1>Title</h1>by me</header><p>text<span class=ad>buy</span></p></article>",
            "Title\ntext",
        ),
        (
            "<main><p>text</p><form>name</form><div id=comments>long long reply</div><p hidden>no</main>",
            "text",
        ),
        (
            "<form><nav>menu</nav><div class='content has-sidebar'><p>text</p></div><aside>more</aside></form>",
            "text",
        ),
        (
            "<div><section><p>first part</section><section><p>other part</section></div>",
            "first part\nother part",
        ),
        ("<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul><p>text", "text"),
        ("<table><tr><td><a href=/>Home</a><td><p>the text</table>", "the text"),
        (
            "<header><h1>Site</h1></header><article></article><div class='cookie-notice'>We use cookies</div>",
            "",
        ),
        ("<article><p>cut off in a tag <a href='x", "cut off in a tag"),
        (
            "<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;",
            "\N{REPLACEMENT CHARACTER} A",
        ),
    ],
    ids=itertools.count(),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_single_page_text(page) == expected


def test_handles_deeply_nested_and_unbalanced_markup():
    assert (
        extract_single_page_text(
            "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " * 20_000
        )
        == "deep"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_content_paths_override_per_page_selection(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "SMALL_SUMMARY_BYTES", broadcast_bytes)
    articles = [random_text(seed, 300) for seed in range(1, 4)] + [
        "",
        *(f"brief {i}" for i in range(8)),
    ]
    rows = [
        (
            page_id,
            f"https://News.example:8080/{page_id}",
            unlabelled_page(page_id, text),
        )
        for page_id, text in enumerate(articles)
    ]
    rows += [
        (50, "http://news.example/other", "<article>own layout</article>"),
        (51, "http://b.example", rows[-1][2]),
    ]
    pages_df = pages(spark, rows)
    assert dict(rank_content_paths(pages_df).select("host", "paths").collect()) == {
        "news.example": ["body>div.x>div.box.n"],
        "b.example": None,
    }
    expected = [*enumerate(articles), (50, "own layout"), (51, BOILERPLATE_NOTICE)]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)


def test_prefers_container_with_headline_over_longer_unlabelled_replies():
    replies = "".join(
        f"<div class=r><p>{random_text(seed, 30)}</div>" for seed in range(1, 6)
    )
    page = f"<div><div class=a><h1>Title</h1><p>{random_text(0, 60)}</div><div class=b>{replies}</div></div>"
    assert extract_single_page_text(page) == f"Title\n{random_text(0, 60)}"


def test_removes_boilerplate_repeated_across_articles(spark):
    def make_page_row(page_id: int, host: str) -> tuple:
        body = f"<p class=k>lead {page_id}<div class=z>Join our club</div><p>{random_text(page_id, 40)}<p>The end"
        return page_id, f"http://{host}/{page_id}", f"<article>{body}</article>"

    def make_expected_row(page_id: int, *boilerplate: str) -> tuple:
        return page_id, "\n".join(
            [f"lead {page_id}", *boilerplate, random_text(page_id, 40), "The end"]
        )

    rows = [make_page_row(page_id, "many.example") for page_id in range(6)] + [
        make_page_row(9, "copies.example")
    ] * 6
    rows += [
        (
            page_id,
            "http://reposts.example",
            f"<article><h1>{page_id}</h1><div>{random_text(0, 40)}</div>",
        )
        for page_id in range(20, 26)
    ]
    expected = [
        *map(make_expected_row, range(6)),
        *[make_expected_row(9, "Join our club")] * 6,
    ]
    expected += [
        (page_id, f"{page_id}\n{random_text(0, 40)}") for page_id in range(20, 26)
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_handles_edge_cases_column_name_collisions_and_empty_input(spark):
    lines = [random_text(seed, 20) for seed in range(10_000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain 😀"),
        *[(3, "http://a.example", "<p>twice")] * 2,
        (4, "http://a.example/long", "<article><p>" + "<p>".join(lines)),
    ]
    actual = extract_main_text(with_colliding_columns(pages(spark, rows))).collect()
    texts = ["", "", "plain 😀", "twice", "twice", "\n".join(lines)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert_same_rows(
        [(row.page_id, row.url, row.text, row.n_chars) for row in actual], expected
    )
    assert_input_columns_preserved(actual[0])
    assert extract_main_text(pages(spark, [])).collect() == []


def test_page_texts_on_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        page_texts(spark, sample_dir),
        [
            (*row[:2], extract_article(row[2]), len(extract_article(row[2])))
            for row in rows
        ],
    )
