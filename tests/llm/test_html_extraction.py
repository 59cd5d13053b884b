"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askonce.llm.html_article import extract_article_text
from askonce.llm.html_extraction import extract_main_text
from askonce.llm.html_tree import parse_html
from askonce.llm.queries import html_extraction
from tests.llm.support import make_unique_words, collect_sorted_rows, read_table_tuples

LINKS_HTML = "".join(f'<li><a href="/{n}">Link number {n}</a>' for n in range(4))
BODY_HTML = (
    "<h1>Title</h1><p>The first paragraph of it.</p><p>The second paragraph of it.</p>"
)
EXPECTED_TEXT = "Title\n\nThe first paragraph of it.\n\nThe second paragraph of it."
COMMENT_HTML = (
    "<p>A reader goes on and on about it, at greater length than the author.</p>"
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr(
        "*", "'extra' AS host", "'extra' AS text", "'extra' AS recurring"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>Menu</nav><main>{BODY_HTML}</main><footer>End</footer>",
        f'<article>{BODY_HTML}<div class="adSlot">Buy</div><form>Name <input></form></article>',
        f'<article>{BODY_HTML}</article><div id="comments"><article>{COMMENT_HTML * 3}</article></div>',
        f'<form><div class="page has-sidebar"><div>{BODY_HTML}</div><div class=sidebar>Tag</div></form>',
        f'<div role=navigation>Menu</div><div class="sidebar-layout">{BODY_HTML}<ul>{LINKS_HTML}</ul></div>',
        f"<div>Menu</div><div>{BODY_HTML}</div><div><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<tr><td>Small print</table>",
        f'<head><title>A</title><script>x="<p>no</p>"</script>{BODY_HTML}<!-- <p>no --><p hidden>no',
        f'<article><header>{BODY_HTML[:14]}</header>{BODY_HTML[14:]}<p style="display: none">no</article>',
    ],
)
def test_separates_article_from_boilerplate_using_markup(page):
    assert extract_article_text(parse_html(page)) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P> a\n <B>b</B>c&nbsp;&amp;lt; &#233;&#x1F600;<br>d<p>e",
            "a bc &lt; é😀 d\n\ne",
        ),
        ('<p title="a > b">1 < 2 <a href=/x/>link</a></p></div></p>', "1 < 2 link"),
        (
            "<article>a<br> <br>b<ul><li>c<ul><li>d</ul><li>e</ul>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ("<p>cut off <a hre", "cut off"),
        (
            f"{BODY_HTML}<section><h2>More</h2>{COMMENT_HTML}</section>",
            f"{EXPECTED_TEXT}\n\nMore\n\n{COMMENT_HTML[3:-4]}",
        ),
        (
            f"<div>{BODY_HTML}<table><tr><td>a<td>b</table></div><div>End</div>",
            f"{EXPECTED_TEXT}\n\na\n\nb",
        ),
        ("<nav>Menu</nav><footer>End</footer>", ""),
    ],
)
def test_text_is_decoded_and_normalised(page, text):
    assert extract_article_text(parse_html(page)) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|a href|b|li|td|h1|h2|div|br|main|article|nav|ul class=ad)/?>",
            fullmatch=True,
        )
        | st.sampled_from(["word", " ", "<", "&#", '"', "<!--", "<script>"])
    ),
    st.booleans(),
)
def test_malformed_html_yields_normalised_blocks(fragments, with_template):
    elements = parse_html("".join(fragments))
    template_digests = (
        {element.digest for element in elements[::2]} if with_template else set()
    )
    for block in extract_article_text(elements, template_digests).split("\n\n"):
        assert block == " ".join(block.split())


def test_html_extraction_returns_exact_article_text(spark, large_dir):
    expected = []
    for page_id, url, page in read_table_tuples(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.S)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(html_extraction(spark, large_dir)) == sorted(expected)


def test_removes_unmarked_blocks_only_when_repeated_within_host(spark, no_broadcast):
    notice = "This notice has no telling markup."
    phrase = "Some articles share this phrase."
    rows, expected = [], []
    for page_id in range(40):
        host = (
            "Big.example:80"
            if page_id < 30
            else "copies.example" if page_id < 38 else "small.example"
        )
        paragraphs = [
            " ".join(make_unique_words(0 if host == "copies.example" else page_id, 20)),
            *[phrase] * (page_id % 3 == 0),
        ]
        paragraphs = paragraphs[:1] if host == "copies.example" else paragraphs
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        rows.append(
            (
                page_id,
                f"https://{host}/{page_id}",
                f"<div>{body}<div id=x{page_id}>{notice}</div></div>",
            )
        )
        expected.append(
            (
                page_id,
                "\n\n".join(paragraphs if page_id < 30 else [*paragraphs, notice]),
            )
        )
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_removes_section_notices_at_page_count_thresholds(spark, no_broadcast):
    rows, expected = [], []
    for section, page_count in enumerate([1000, 1000, 1000, 1000, 999, 100, 99]):
        inner_notice, outer_notice = (
            f"An {kind} notice of section {section}." for kind in ("inner", "outer")
        )
        for page_id in range(len(rows), len(rows) + page_count):
            first_text, second_text = (
                " ".join(make_unique_words(2 * page_id + offset, 12))
                for offset in range(2)
            )
            section_html = (
                f"<section><h2>Part {section}</h2><p>{second_text}</p></section>"
            )
            table_html = f"<table><tr><td>{page_id}<td>Kind {section}</table>"
            page = f"<div><h1>Title {page_id}</h1><p>{first_text}</p><p>{inner_notice}</p>{section_html}{table_html}<div>{outer_notice}"
            rows.append((page_id, f"https://large.example/{page_id}", page))
            expected_blocks = [
                f"Title {page_id}",
                first_text,
                *[inner_notice] * (page_count < 1000),
                f"Part {section}",
                second_text,
                str(page_id),
            ]
            expected.append(
                (
                    page_id,
                    "\n\n".join(
                        [
                            *expected_blocks,
                            f"Kind {section}",
                            *[outer_notice] * (page_count < 100),
                        ]
                    ),
                )
            )
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div><h1>{title}</h1></div><div id=a>{one}{two}</div><div>{posts}</div></div>{side}",
        "<h1><a href=/>Site</a></h1><div><h2>{title}</h2>{one}{two}</div><div>{posts}</div>{side}",
        "<article><h1>{title}</h1>{one}{ad}{two}<section><h3>Talk</h3>{posts}</section></article>",
        "<div><div class=a><h1>{title}</h1>{one}</div>{ad}<div class=a>{two}</div></div>{side}",
        "<h1>{title}</h1>{one}{two}{ad}<h3>Talk</h3>{posts}",
        "<div class=sidebar><div class=share><h1>{title}</h1>{one}{two}</div></div>{posts}{side}",
    ],
)
def test_extracts_article_without_semantic_class_names(layout):
    def make_text(word_count):
        return " ".join(make_unique_words(rng.random(), word_count))

    rng, pages_by_text = random.Random(0), {}
    for page_index in range(20):
        blocks = [make_text(6), *[make_text(rng.randint(9, 80)) for _ in range(2)]]
        posts = [
            f"<div><b>{make_text(1)}</b> 2021-03-04<p>{make_text(60)}</div>"
            for _ in range(page_index % 4)
        ]
        body = layout.format(
            title=blocks[0],
            one=f"<p>{blocks[1]}</p>",
            two=f"<p>{blocks[2]}</p>",
            posts="".join(posts),
            ad=f"<div><a href=/buy>{make_text(8)}</a></div>",
            side=f"<div><h3>More</h3><p>{make_text(30)}</p></div>",
        )
        page = f"<title>{blocks[0]} - Site</title><ul>{LINKS_HTML}</ul>{body}<p>The small print.</p>"
        pages_by_text["\n\n".join(blocks)] = parse_html(page)
    shared_digests = set.intersection(
        *[{element.digest for element in page} for page in pages_by_text.values()]
    )
    assert [
        extract_article_text(page, shared_digests, shared_digests)
        for page in pages_by_text.values()
    ] == list(pages_by_text)


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>many words" * 30_000
    rows = [
        (1, None, BODY_HTML),
        (2, "no url", None),
        (3, "http://a.example", ""),
        (None, "", "plain"),
    ]
    rows += [(4, "http://a.example", nested_html)] * 2 + [
        (5, "http://a.example", long_html)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [
        *[
            (None, "plain"),
            (1, EXPECTED_TEXT),
            (2, ""),
            (3, ""),
            (4, "deep"),
            (4, "deep"),
        ],
        (5, "\n\n".join(["many words"] * 30_000)),
    ]
