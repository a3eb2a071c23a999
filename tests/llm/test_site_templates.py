"""Tests for extracting a page's main text by removing site template boilerplate. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_rows
from tests.llm.corpus import (
    PAGE_SCHEMA,
    collect_values_by_id,
    generate_prose,
    table,
    with_clashing_columns,
)
from wickwork.llm import queries
from wickwork.llm.html_tree import parse
from wickwork.llm.page_text import main_text
from wickwork.llm.site_templates import extract_main_text
from wickwork.sources.dataset import Dataset

PAGES = {
    "<p>a &amp;lt; b&nbsp;&#233;\n c<br>d<p>e<b>f</b> <i>g": "a &lt; b é c d\n\nef g",
    "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>x --><p title='a>b'>1 < 2</b></div>": "1 < 2",
    "<ul><li>one<li class=ad>buy<li>two</ul><table><tr><td>x<td>y<tr><td>z</table>": "one\n\ntwo\n\nx\n\ny\n\nz",
    "<p class='cookie-notice'>ok?<p class=shadow>text<div hidden>no</div><form><p>mail</form>": "text",
    "<div><a href=/>Home</a> | <a href=/>News</a></div><p>See <a>this</a> for much more": "See this for much more",
    "<header><h1>Site</h1></header><aside><article>tease</article></aside><article><p>text</article>end": "text",
    "<form><div class=sidebar><article><header><h1>Title</h1></header><a>text</a><footer>tags": "Title\n\ntext",
    "<main class=has-sidebar>text<section id=readerComments><article>first!</article></section></main>": "text",
    "<h1>Title</h1><p>teaser<article>text</article>": "Title\n\ntext",
    "Sale<div><div><h1>Title</h1>by me</div><p>a long text</div><div>first!</div>": "Title\n\nby me\n\na long text",
    "<p>text<div><h3>2 Comments</h3><p>far longer than the text</div>": "text",
    "<div class=content-sidebar><div class=post-header><h1>Title</h1></div>text</div>": "Title\n\ntext",
    "<p>cut off <a href='x": "cut off",
    "<div>" * 20_000 + "deep" + "<b>" * 20_000 + "</i>" * 20_000: "deep",
    "&#" + "9" * 5_000 + ";": "\ufffd",
    "": "",
}
FUZZ_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "a article b br div h1 li main nav p script td".split()
    ),
    *["<", ">", "<p class=", "'", "/", "<!--", "-->", "&amp", "word", " ", "\n"],
]


def make_non_semantic_page(body: str, advert: str = "") -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    parts = ("Welcome to our site", advert, body, "<b>We</b> own this.")
    return "<div>" + "".join(f"<div>{part}</div>" for part in parts) + "</div>"


@pytest.mark.parametrize("page, text", PAGES.items(), ids=range(len(PAGES)))
def test_extracts_single_page_text_from_markup_alone(page, text):
    assert main_text(page, set(), set()) == (text, 0)


def test_removes_subtrees_repeated_within_a_host(spark):
    cases = [
        (
            ("http://BIG.org/", "https://big.org/")[seed % 2],
            make_non_semantic_page(body, f"Offer {seed % 4}"),
            body,
        )
        for seed, body in enumerate(generate_prose(seed, 20) for seed in range(80))
    ]
    cases += [
        (
            "http://small.org/",
            make_non_semantic_page(f"<b>We</b> say {seed}"),
            f"We say {seed}",
        )
        for seed in range(3)
    ]
    full_text = "Welcome to our site\n\ntext\n\nWe own this."
    urls_without_templates = [
        "http://single.org/",
        *[None, "no host", "http://copies.org/"] * 3,
    ]
    cases += [
        (url, make_non_semantic_page("text"), full_text)
        for url in urls_without_templates
    ]
    for seed in range(10):
        quote = "<p>A famous quote" * (seed < 6)
        page = f"<article><h1>News {seed}</h1>{quote}<p>Tell your friends</article>"
        expected = f"News {seed}" + "\n\nA famous quote" * (seed < 6)
        cases.append(("http://news.org/", page, expected))
        cases.append(
            (
                "http://blog.org/",
                make_non_semantic_page(f"<p>News {seed}{quote}"),
                expected,
            )
        )
    pages = table(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    assert collect_values_by_id(extract_main_text(pages), "text") == [
        text for *_, text in cases
    ]


def test_main_text_query_returns_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        Dataset(spark, sample_dir).table("pages"), "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_rows(
            queries.page_main_texts(spark, sample_dir),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_prose(1, 60_000).replace("\n", "\n\n")
    rows = [
        (None, None, None),
        (1, "", "😀"),
        (1, "", "😀"),
        (2, "http://a.org", long_text.replace("\n\n", "<p><b>")),
    ]
    result = extract_main_text(with_clashing_columns(table(spark, rows, PAGE_SCHEMA)))
    expected = [(None, "", 0), *[(1, "😀", 1)] * 2, (2, long_text, len(long_text))]
    assert collect_rows(result, "page_id", "text", "n_chars") == expected
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(page):
    digests = [element.digest for element in parse(page)[1]]
    text, _ = main_text(page, set(digests[::2]), set(digests[::4]))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )
