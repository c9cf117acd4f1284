"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import math
import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stargauge.llm import density
from stargauge.llm.density import composite_density, measure
from stargauge.llm.html_tree import parse_page
from stargauge.llm.main_text import extract_main_text, extract_page_text
from stargauge.llm.queries import page_texts, read_text_table
from tests.llm.plain import HtmlElement, densest_text
from tests.llm.texts import generate_sentence, with_conflicting_columns
from tests.support import assert_same_rows

ARTICLE_PARAGRAPHS = [generate_sentence(seed, 50) for seed in range(4)]
MENU = (
    "<div>" + "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(8)) + "</div>"
)


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def render_posts(tag: str, n_words: int) -> str:
    posts = (
        f'<a href="/u">user{n}</a><p>{generate_sentence(n, n_words)}</p>'
        for n in range(4)
    )
    return "".join(f"<{tag}>{post}</{tag}>" for post in posts)


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    expected = 100 / 4 * math.log(100 / 20 * 4 / 2) / math.log(base)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(expected)
    assert (
        composite_density(100, 4, 100, 4, 0.3) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_node_sums_child_densities():
    _, div, first, link, second = measure(
        parse_page('<div><p>abc <a href="">de</a><p>fghi</div>')
    )
    assert (div.chars, div.link_chars, div.tags, div.links) == (9, 2, 3, 1)
    assert (
        div.density_sum == pytest.approx(first.density + second.density)
        and link.density == 0
    )


def test_density_finds_article_without_semantic_markup():
    comments = "".join(
        f'<div><a href="/u">user{n}</a><p>{generate_sentence(n, 8)}</p></div>'
        for n in range(4)
    )
    page = (
        f"{MENU}<div>Buy now and save.</div><div><h1>Title</h1><div>{render_paragraphs(ARTICLE_PARAGRAPHS)}<p>End.</p>"
        f"</div></div><div>{comments}</div><div>© Example {MENU}</div>"
    )
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS, "End."]


def test_additional_sections_must_meet_body_path_density_threshold():
    sparse = "".join(f"<span>{n}</span>" for n in range(40))
    sections = (
        render_paragraphs(ARTICLE_PARAGRAPHS[:3]),
        f"<h2>More</h2><p>{ARTICLE_PARAGRAPHS[3]}</p>",
        sparse,
    )
    page = MENU + "".join(f"<section>{section}</section>" for section in sections)
    assert extract_page_text(page).split("\n") == [
        *ARTICLE_PARAGRAPHS[:3],
        "More",
        ARTICLE_PARAGRAPHS[3],
    ]


def test_removes_explicit_boilerplate_even_when_longer_than_article():
    long_content = render_paragraphs(ARTICLE_PARAGRAPHS)
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ top: 0 }}</style>
        <script>if (a < b) write("</p><p>no")</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookieNotice">{long_content}</div>
        <main><article><header><h1>Short</h1></header><p>First.<!-- <p>no --></p>
        <div class='ad-slot'>Buy now.</div><p hidden>no</p>{MENU}<form><p>no</p></form>
        <p>Second <span style="display: none">no</span>one.</p><footer>no</footer></article>
        <section class="comments"><article>{long_content}</article></section></main>
        <aside>{long_content}</aside><footer>{long_content}</footer>"""
    assert extract_page_text(page) == "Short\nFirst.\nSecond one."


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{notice}</div><div><div><h1>Title</h1><p>{story}</p></div><div>{remarks}</div></div>",
        "<div><div><h1>Title</h1></div><div><p>{story}</p></div></div><div>{remarks}</div>",
        "<table><tr><td>Example site<tr><td>{menu}<td><h2>Title</h2>{story}<td>Buy it now</table>",
    ],
    ids=["beside its title", "after its title", "in a table"],
)
def test_finds_short_article_without_semantic_markup(layout):
    comments = "".join(
        f'<div><a href="/u">user</a><p>{generate_sentence(n, 40)}</p></div>'
        for n in range(5)
    )
    page = layout.format(
        story=ARTICLE_PARAGRAPHS[0],
        notice=generate_sentence(9, 60),
        remarks=comments,
        menu=MENU,
    )
    assert extract_page_text(page) == f"Title\n{ARTICLE_PARAGRAPHS[0]}"


def test_form_wrapping_entire_page_is_not_boilerplate():
    page = f"<form>{MENU}<div><h1>Title</h1>{render_paragraphs(ARTICLE_PARAGRAPHS)}</div></form>"
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<form>{menu}<div><h2>Title</h2>{story}</div></form>",
        '<div class="sidebar-left"><article><h2>Title</h2>{story}</article><aside>no</aside></div>',
        '<article class="comments-open"><h1>Title</h1>{story}</article><aside>{story}{story}',
    ],
    ids=["form", "layout", "state"],
)
def test_keeps_article_inside_boilerplate_like_wrapper(layout):
    page = layout.format(menu=MENU, story=render_paragraphs(ARTICLE_PARAGRAPHS))
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f'<div class="cookie-notice"><p>{" ".join(ARTICLE_PARAGRAPHS)}</p></div>'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'{MENU}<div id="comments"><h2>Comments</h2>{render_posts("div", 50)}</div>'
        )
        == ""
    )


def wrap_in_boilerplate(content: str) -> str:
    return f"<nav>{MENU}</nav>{content}<footer>© Example {MENU}</footer>"


@pytest.mark.parametrize(
    "layout",
    [
        '<article><h1>Title</h1><div class="article-body ad-free">{}</div></article>',
        '<article><h1>Title</h1><div class="ad">{}</div></article>',
        '<h1>Title</h1><div class="content-sidebar-wrap">{}</div>',
        '<div><h1>Title</h1><div class="elementor-widget-container">{}</div></div>',
        "<div>3 May 2021</div><form><h2>Title</h2>{}</form><div>All rights reserved.</div>",
        '<div>3 May 2021</div><article class="post comments-enabled"><h2>Title</h2>{}</article>',
        '<article class="post comments-enabled"><h2>Title</h2>{}</article><p>On 3 May 2021</p>',
    ],
    ids=[
        "ad-free",
        "ad",
        "sidebar wrap",
        "widget",
        "form",
        "date before",
        "date after",
    ],
)
def test_tag_or_class_name_alone_never_removes_densest_subtree(layout):
    page = wrap_in_boilerplate(layout.format(render_paragraphs(ARTICLE_PARAGRAPHS[:3])))
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_PARAGRAPHS[:3]]


@pytest.mark.parametrize("place", [1, 3], ids=["within", "at the end"])
@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            f'<section id="binary-search"><h2>A</h2><p>{ARTICLE_PARAGRAPHS[3]}</p></section>',
            ["A", ARTICLE_PARAGRAPHS[3]],
        ),
        (
            f'<section id="social-life"><p>{ARTICLE_PARAGRAPHS[3]}</p></section>',
            [ARTICLE_PARAGRAPHS[3]],
        ),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<p>It fell to <span class="share-price">12 cents</span>.</p>',
            ["It fell to 12 cents."],
        ),
        ("<div><table><tr><td>1<td>2</table></div><ul><li>a<li>b</ul>", [*"12ab"]),
        ("<div><figure><img><figcaption>A cat</figcaption></figure></div>", ["A cat"]),
        (f'<ol class="commentlist">{render_posts("li", 60)}</ol>', []),
        (
            f'<ol class="commentlist"><li>{generate_sentence(1, 20)}<li>{generate_sentence(2, 20)}</ol>',
            [],
        ),
        (f'<div id="disqus_thread">{render_posts("div", 60)}</div>', []),
        (
            f"<section><h3>4 responses</h3>{render_posts('div', 60)}<form>Reply</form></section>",
            [],
        ),
        (f'<div class="adsbygoogle">{generate_sentence(1, 20)}</div>', []),
        ('<div><a href="/buy">Buy now</a> and <b>save</b>.</div>', []),
    ],
    ids=lambda value: (
        value[:28] if isinstance(value, str) else "kept" if value else "dropped"
    ),
)
def test_filters_blocks_within_article_by_density(markup, blocks, place):
    before = ARTICLE_PARAGRAPHS[:place]
    after = ARTICLE_PARAGRAPHS[place:3]
    page = f"<article><h1>Title</h1>{render_paragraphs(before)}{markup}{render_paragraphs(after)}</article>"
    assert extract_page_text(wrap_in_boilerplate(page)).split("\n") == [
        "Title",
        *before,
        *blocks,
        *after,
    ]


@pytest.mark.parametrize(
    "remarks",
    [
        "<section><h3>Remarks</h3><p>Nice!</p><p>Thanks for this.</p></section>",
        f'<div id="disqus_thread"><p>Nice! {generate_sentence(1, 12)}</p><p>{generate_sentence(2, 12)}</p></div>',
    ],
    ids=["chapter", "box"],
)
def test_low_density_section_is_kept_mid_article_but_dropped_at_end(remarks):
    prefix = (
        f"<article><h1>Title</h1>{render_paragraphs(ARTICLE_PARAGRAPHS[:3])}{remarks}"
    )
    assert extract_page_text(wrap_in_boilerplate(f"{prefix}</article>")).split(
        "\n"
    ) == ["Title", *ARTICLE_PARAGRAPHS[:3]]
    assert "Nice!" in extract_page_text(
        wrap_in_boilerplate(f"{prefix}<p>{ARTICLE_PARAGRAPHS[3]}</p></article>")
    )


def generate_page(seed: int) -> HtmlElement:
    def generate_paragraph(n_words: int) -> HtmlElement:
        words = generate_sentence(rng.random(), rng.randint(n_words // 2, n_words))
        inline = [
            HtmlElement(rng.choice("ab"), " it")
            for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        return HtmlElement("p", words, *inline)

    def generate_children(depth: int) -> list[HtmlElement]:
        n_words = rng.choice([6, 15, 60])
        nesting_flags = [rng.random() < depth / 3 for _ in range(4)]
        child_flags = nesting_flags[: rng.randint(2, 4)]
        return [
            (
                HtmlElement("div", *generate_children(depth - 1))
                if is_nested
                else generate_paragraph(n_words)
            )
            for is_nested in child_flags
        ]

    rng = random.Random(seed)
    return HtmlElement("body", *generate_children(3))


def test_generated_pages_match_reference_unless_density_is_constant(monkeypatch):
    pages = {page.html(): densest_text(page) for page in map(generate_page, range(150))}
    assert [extract_page_text(html) for html in pages] == list(pages.values())
    monkeypatch.setattr(
        density, "composite_density", lambda chars, *_: float(chars > 0)
    )
    assert (
        sum(extract_page_text(html) == text for html, text in pages.items())
        < len(pages) / 5
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div><table><tr><td><article><p>a</p></div><p>b</p></article></table></div>",
        "<span><article><p>a</p></span><p>b</p></article>",
        "<article><p>a</p><b><aside></b>no</aside><p>b</p></article>",
        '<ARTICLE><P>a</P><P HIDDEN>no</P><DIV STYLE="DISPLAY:NONE">no</DIV><P>b</P></ARTICLE>',
        '<article><p>a</p><search>no</search><div role="search">no</div><p>b</p></article>',
        '<article><p>a</p><pre><span class="comment">b</span></pre></article>',
    ],
    ids=[
        "stray div",
        "early span",
        "early bold",
        "upper case",
        "search",
        "highlighted code",
    ],
)
def test_edge_case_markup_does_not_truncate_article_or_add_text(page):
    assert extract_page_text(page) == "a\nb"


@pytest.mark.parametrize(
    "inner, expected",
    [
        ("<p> a \n\t b&nbsp;c </p><p></p><P>d</P>", "a b c\nd"),
        ("<p>un<b>broken</b> <a href='/x>y'>link</a>.", "unbroken link."),
        (
            "<p>&amp;lt; &eacute; &#x41;&#66; &copy 1 < 2 &unknown;",
            "&lt; é AB © 1 < 2 &unknown;",
        ),
        ("<p><b>open<br><p>next</b></i> one", "open\nnext one"),
        (
            "<h1>a</h2>b<ul><li>c<li>d<ul><li>e</ul></ul><table><td>f<td>g",
            "\n".join("abcdefg"),
        ),
        ("<p>same<p>same", "same\nsame"),
        ("<p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
        ("<p>cut <a href='unfinished", "cut"),
    ],
    ids=[
        "spaces",
        "inline",
        "references",
        "unclosed",
        "blocks",
        "repeats",
        "digits",
        "cut off",
    ],
)
def test_splits_blocks_and_normalizes_text(inner, expected):
    assert extract_page_text(f"<article>{inner}") == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b><p>", "</div>", "<a ", "<!--", "<script ", "<"]
)
def test_repeated_malformed_markup_parses_in_linear_time(piece):
    assert extract_page_text("<article><p>text</p>" + piece * 30_000).startswith("text")


@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div>|</div>|<a href>|<nav>|<li>|<h1>|<|x| ".split("|")
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_pages(frame):
    paragraphs = [generate_sentence(seed, 30) for seed in range(3000)]
    pages = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, "bare"),
        (None, "bare"),
        (4, render_paragraphs(paragraphs)),
    ]
    pages_df = with_conflicting_columns(frame(pages, "page_id bigint, html string"))
    pages_df = pages_df.withColumn("text", pages_df.page_id)
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "bare"),
        (None, "bare"),
        (4, "\n".join(paragraphs)),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_text_table(spark, corpus_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(page_texts(spark, corpus_dir), expected)
