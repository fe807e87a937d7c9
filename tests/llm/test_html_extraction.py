"""Tests for HTML article extraction. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stakesignal.llm.html_extraction import extract_articles
from stakesignal.llm.html_page import Page
from stakesignal.llm.queries import page_articles
from tests.llm.samples import LONG_TEXT, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
A = generate_text(1, 30)
B = generate_text(2, 30)
NOISE = generate_text(3, 90)


def extract_main_text(markup: str) -> str:
    page = Page(markup)
    return page.text_of(page.best())


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a&amp;b\n\t&#233;&nbsp;<i>c</i>d &lt;p&gt; 1 < 2", "a&b é cd <p> 1 < 2"),
        (
            "<P><B>a<BR>b<p>c<ul><li>d<li>e</ul><table><tr><td>f<td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>a",
            "a",
        ),
        (
            "<p>a<span class=ad>x</span><b hidden>y</b> <code><span class=comment>b</span></code>",
            "a b",
        ),
        (
            f"<header><h1>Site</h1></header><nav>x</nav><p>{A}<aside>{NOISE}</aside><footer>y</footer>",
            A,
        ),
        (
            f"<article><header><h1>T</h1><p>by me</header><p>{A}<form>x</form><div id=comments>{NOISE}</div>",
            f"T\n{A}",
        ),
        (
            f"<article><section><p>{NOISE}</section><div class=adSlot>x</div><section><p>b</section>",
            f"{NOISE}\nb",
        ),
        (
            f"<div class=post><h1>T</h1><div class=x><p>{A}<p>{B}</div></div><div class=cookie-notice>y",
            f"T\n{A}\n{B}",
        ),
        (
            f"<div class=part><p>{NOISE}</div><div class=other>x</div><div class=part><p>b</div>",
            f"{NOISE}\nb",
        ),
        (
            f"<form><div class='page has-sidebar'><h1>T</h1><p>{A}</div></form>",
            f"T\n{A}",
        ),
        (
            f"<div><p>{A}<ul><li><a href=1>x</a><li><a href=2>y</a></ul><p><a href=3>source</a></div>",
            f"{A}\nsource",
        ),
        (
            f"<main><div><h1>T</h1><p>{A}<p>{B}</div><div><p>{NOISE}</div></main>",
            f"T\n{A}\n{B}",
        ),
        (
            f"<table><tr><td><a href=1>x</a><br><a href=2>y</a><td><h2>T</h2>{A}<br>{B}<td>z",
            f"T\n{A}\n{B}",
        ),
        (
            f"<article class='post comments-open'><p>{A}</article><article class=comment><p>{NOISE}",
            A,
        ),
        ("<nav>x</nav><footer>y</footer>", ""),
        (
            f"<div class=layout-sidebar><article><h2>T</h2><p>{A}</article><aside>{NOISE}</aside></div>",
            f"T\n{A}",
        ),
        (
            f"<form><nav>x</nav><div><h2>T</h2><p>{A}</div><footer>y</footer></form>",
            f"T\n{A}",
        ),
        (
            f"<form><div class=page-sidebar-left><div><h2>T</h2><p>{A}</div><div class=sidebar>y</div>",
            f"T\n{A}",
        ),
        (
            f"<h1>Site</h1><form><article><h2>T</h2><p>{A}</article></form><p>Copyright",
            f"T\n{A}",
        ),
        (
            f"<div class=sidebar><article><p>{NOISE}</article></div><div><h2>T</h2><p>Short.</div>",
            "T\nShort.",
        ),
        (
            f"<main><div class=lead><p>Lead</div><div class=text>{NOISE}</div><div><p>x</div></main>",
            f"Lead\n{NOISE}",
        ),
        (
            f"<div><p>Short.</div><div class=sidebar><h3>About</h3><p>{NOISE}</div>",
            "Short.",
        ),
        (
            f"<div>Short.</div><div id=comments><h2>C</h2><article><p>{NOISE}</article></div>",
            "Short.",
        ),
        *(
            (
                f"<article><h1>T</h1><p>{A}<section id={section_id}><h2>S</h2><p>b</section></article>",
                f"T\n{A}\nS\nb",
            )
            for section_id in (
                "side-effects",
                "related-work",
                "discussion",
                "social-impact",
            )
        ),
        (
            f"<article><p>{A}<div id=ad-hoc><h2>Ad hoc</h2>b</div><div id=inline-ad><h2>Buy</h2>{B}",
            f"{A}\nAd hoc\nb",
        ),
        (
            f"<main><p>{A}<section id=reader-comments><h2>Reader comments</h2><p>{B}</section></main>",
            A,
        ),
        (
            f"<article><h2><span id=Side_effects>T</span></h2><p>{A}<div id=share>Share this</div>",
            f"T\n{A}",
        ),
        (
            f"<article><p>{A}<section id=related><h2>More</h2><a href=1>Another story</a></section>",
            A,
        ),
        (
            f"<article><p>{A}<section id=discussion><h2>Talk</h2><div class=comment>{B}</div></section>",
            A,
        ),
        (
            f"<main><p>Lead<div class=content><p>{NOISE}</div><p>Closing</main><p>© Site",
            f"Lead\n{NOISE}\nClosing",
        ),
        (
            f"<div><p>Lead.<div><div class=content><p>{NOISE}</div></div><p><a href=1>Next page.</a>",
            f"Lead.\n{NOISE}",
        ),
        ("<div>" * 20_000 + "a&#" + "9" * 5000 + ";", "a\ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_article_from_single_page(markup, text):
    assert extract_main_text(markup) == text


HTML_FRAGMENTS = [
    *"< > </ /> <!-- div p li td article script h1 x".split(),
    "a href",
    " class=",
    '"',
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(markup):
    assert all(
        line == " ".join(line.split()) for line in extract_main_text(markup).split("\n")
    )


def test_host_consensus_corrects_page_level_scoring_errors(spark):
    def make_page(post_id: int, article: str, sidebar: str) -> str:
        return f"<div class='w post-{post_id}'><div class=k1><p>{article}</div></div><div class=k2><p>{sidebar}</div>"

    misleading_page = make_page(9, "Short.", NOISE)
    assert extract_main_text(misleading_page) == NOISE
    rows = [
        (
            page_id,
            f"https://Host.example/{page_id}",
            make_page(page_id, generate_text(page_id, 60), "Hi."),
        )
        for page_id in range(6)
    ]
    rows += [
        (6, "http://host.example?x", misleading_page),
        (7, "http://host.example/", f"<main>{A}</main>"),
    ]
    rows += [(8, "http://other.example/", misleading_page)]
    actual_df = extract_articles(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text", "by_consensus"
    )
    expected_regular_rows = [
        (page_id, generate_text(page_id, 60), True) for page_id in range(6)
    ]
    assert_same_rows(
        actual_df,
        [*expected_regular_rows, (6, "Short.", True), (7, A, False), (8, NOISE, False)],
    )


@pytest.mark.parametrize("intro", ["", "<p>Welcome."], ids=["empty", "filled"])
def test_top_voted_path_from_another_template_does_not_override_article(spark, intro):
    rows = [
        (
            page_id,
            "http://h/",
            f"<div class=intro><p>{generate_text(page_id, 40)}</div>",
        )
        for page_id in range(10)
    ]
    rows += [
        (
            page_id,
            "http://h/",
            f"<div class=intro>{intro}</div><article>{generate_text(page_id, 40)}",
        )
        for page_id in range(10, 15)
    ]
    actual_df = extract_articles(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(
        actual_df, [(page_id, generate_text(page_id, 40)) for page_id in range(15)]
    )


def test_host_consensus_matches_reference_with_many_templates_and_ties(spark):
    rng, pages = random.Random(1), []
    for page_id in range(400):
        divs = rng.sample(range(14), 3)
        text_by_class = {
            f"b{div}": generate_text(page_id, 20 * size)
            for size, div in enumerate(divs)
        }
        pages.append((f"h{rng.randrange(9)}", text_by_class))
    votes = Counter(
        (host, max(divs, key=lambda div: len(divs[div]))) for host, divs in pages
    )
    non_empty_counts = Counter(
        (host, div) for host, divs in pages for div, text in divs.items() if text
    )
    rows, expected, tie_count = [], [], 0
    for page_id, (host, divs) in enumerate(pages):
        markup = "".join(f"<div class={div}>{text}</div>" for div, text in divs.items())
        rows.append((page_id, f"http://{host}/", markup))
        candidates = [
            (
                votes[host, div]
                / (non_empty_counts[host, div] + 1)
                * (votes[host, div] > 1),
                len(text),
                text,
            )
            for div, text in divs.items()
            if text
        ]
        expected.append((page_id, max(candidates)[2], max(candidates)[0] > 0))
        tie_count += candidates[0][0] == candidates[1][0] > 0
    assert tie_count > 5
    assert_same_rows(
        extract_articles(make_df(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "text", "by_consensus"
        ),
        expected,
    )


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "http://h/", None),
        (None, "", ""),
        *[(3, "http://h/", f"<p>{LONG_TEXT}")] * 2,
    ]
    pages_df = add_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    expected = [
        (page_id, url, (markup or "").removeprefix("<p>"))
        for page_id, url, markup in rows
    ]
    assert_same_rows(
        extract_articles(pages_df).select("page_id", "url", "text"), expected
    )
    assert extract_articles(pages_df.limit(0)).count() == 0


def test_extracts_article_element_text_from_sample_pages(spark, data_root):
    expected = []
    for page in read_rows(str(data_root / "sf0.01"), "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.S)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        page_articles(spark, str(data_root / "sf0.01")).drop("path", "by_consensus"),
        expected,
    )
