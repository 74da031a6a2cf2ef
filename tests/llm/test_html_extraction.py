"""Tests for HTML main text extraction. All pages, ads and reader comments here are synthetic."""

import html
import re
from math import e, log

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lineloom.llm import plans
from lineloom.llm.dom import Node
from lineloom.llm.html_extraction import composite_density, extract_main_text, main_text
from tests.llm.sites import STYLES, Page
from tests.llm.texts import PAGES_SCHEMA, generate_text, with_conflicting_columns, words
from tests.support import collect_multiset, make_df, get_physical_plan

TITLE, *PARAGRAPHS = (generate_text(count, count, 200) for count in (6, 80, 3, 60, 45))
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
FRAGMENTS = "<p> </p> <a href=x> </a> <div> </div> <svg> <![ <!-- < & x <h1>".split()
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "opening": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "ending": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[2:]),
    "menu": "<ul>"
    + "".join(f"<li><a href=/>{word}</a>" for word in words(8, "menu"))
    + "</ul>",
    "blurb": generate_text(15, "blurb"),
    "essay": f"<p>{generate_text(400, 'essay')}</p>",
    "replies": "".join(
        f"<div><a href=/>user</a><p>{generate_text(30, n)}</p></div>" for n in range(5)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}
        </header>{opening}<aside>{essay}</aside>{ending}<footer>{blurb}</footer></article>
        <section>{replies}</section></main><footer>{essay}</footer>""",
    "class names": """<div class="cookie-notice">{essay}</div><div class="page has-sidebar"><div>
        {title}{opening}<div class="adSlot">{blurb}</div>{ending}</div><div id=comments>{essay}
        </div></div>""",
    "unnamed divs": """<div>{menu}</div><div>{blurb}</div><div><div>{title}{opening}{menu}{ending}
        </div><div><h3>More</h3>{menu}</div></div><div>{replies}</div><div>{blurb}</div>""",
    "title apart": "<div>{menu}</div><div>{title}<div>{opening}{ending}</div></div><p>{blurb}</p>",
    "split by an advert": """<div>{menu}</div><div><div class=text>{title}{opening}</div>
        <div><a href=/>{blurb}</a></div><div class=text>{ending}</div></div>""",
    "sections": "{menu}<div>{title}<section>{opening}</section><section>{ending}</section></div>",
    "table": "<table><tr><td>{menu}<td>{title}{opening}{ending}<tr><td>{blurb}</table>",
    "wrapped in a form": """<form><div>{menu}</div><div>{title}{opening}{ending}<div hidden>{essay}
        </div><form><label>{blurb}</label><button>Go</button></form></div></form>""",
    "more replies than article": """<article>{title}{opening}{ending}</article>
        <section><h3>Replies</h3>{replies}{replies}{replies}{replies}{essay}</section>""",
    "replies within": "<div>{title}{opening}{ending}<div><h3>Replies</h3>{replies}</div></div>",
    "deeply nested": "<div>" * 5000 + "{title}{opening}{ending}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout].format(**PARTS)) == ARTICLE


@pytest.mark.parametrize("style", STYLES)
def test_random_pages_retain_full_article_and_rarely_include_boilerplate(style):
    pages = [Page(seed, style) for seed in range(1000, 1300)]
    results = [(page.article, main_text(page.html)) for page in pages]
    assert all(article in text for article, text in results)
    exact_match_rate = sum(article == text for article, text in results) / len(pages)
    assert exact_match_rate >= (0.85 if style == "anonymous" else 1)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("bare\n\ttext", "bare text"),
        ("<p>a<b>b</b>c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;", "abc d <e> &amp; 😀"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p>x</i></div>',
            "x",
        ),
        (
            "<article><p>see</p><p><a href=/>this link</a></p></article>",
            "see this link",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


def test_composite_density_matches_published_formula():
    body = Node("body", {}, None, chars=1000, link_chars=200)
    node = Node("div", {}, body, chars=300, link_chars=30, tags=4, link_tags=2)
    expected = 50 * log(10 * 3) / log(log(300 / 270 * 30 + 0.2 * 300 + e))
    assert composite_density(node, body) == pytest.approx(expected)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_for_null_empty_duplicate_and_large_pages(spark):
    long_text = generate_text(200_000, "long", 10**6)
    rows = [(1, None, None), (1, None, ""), *[(None, "u", f"<p>{long_text}")] * 2]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("key", "text")
    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == {
        (1, ""): 2,
        (None, long_text): 2,
    }


def test_plan_extracts_sample_articles_without_shuffle(spark, larger_sample):
    def extract_article(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_multiset(spark.read.parquet(f"{larger_sample}/pages.parquet"))
    result_df = plans.page_texts(spark, larger_sample)
    expected = {
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    }
    assert set(collect_multiset(result_df)) == expected
    assert "Exchange" not in get_physical_plan(result_df)
