import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_clashing_columns
from wardcast.llm.extraction import extract_main_text, host_paths
from wardcast.llm.html_pages import parse_page
from wardcast.session import create_literal_df

FIRST, SECOND, CLUTTER = (generate_text(random.Random(seed), 40) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}"
MENU_HTML = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a><li><a href='/c?a>b'>Three</a></ul>"


def extract_standalone_text(html):
    page = parse_page(html)
    return page.text(page.choose([]))


def pages(spark, rows):
    return create_literal_df(spark, rows, "url string, html string")


@pytest.mark.parametrize(
    "html",
    [
        f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav>
            <article>{ARTICLE_HTML}</article><footer>{CLUTTER}""",
        f"""<title>No</title><script>t='</p>'</script><!-- <p>no -->
            {MENU_HTML}{ARTICLE_HTML}<aside>{CLUTTER}</aside>""",
        f"""<div class='layout sidebar-right'><div id=post-17>{ARTICLE_HTML}</div>
            <div class=sideBar>{CLUTTER * 9}""",
        f"<form id=page><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table></form>",
        f"""<main><div class=cookie-notice>{CLUTTER}</div>
            <article><header><h1>Title</h1>{MENU_HTML}</header><section><p>{FIRST}</section>
            <div class="ad slot"><div>{CLUTTER}</div></div><p hidden>No
            <section><p>{SECOND}</section><form>Your mail <input></form>
            <section id=comments><article><p>{CLUTTER * 9}</article></section></article></main>""",
        f"""<div><div role=navigation>{CLUTTER}</div>
            <div class=x><h1>Title</h1><div class=y>{FIRST}</div><div style="display: none">No</div>
            <div class=y>{SECOND}</div></div><div>{CLUTTER}</div>""",
        f"""<div id=header><h1>Site</h1></div>
            <div class=post><header><h1>Title</h1>Monday</header><p>{FIRST}<p>{SECOND}</div>""",
        f"<div class=col-md-4><p>{CLUTTER}</div><div class=col-md-8>{ARTICLE_HTML}</div>",
        f"""<form><div class=sidebar-layout><div class=entry><div class=a><h2>Title</h2></div>
            <div class=b><p>{FIRST}<p>{SECOND}</div></div><div class=sidebar>{CLUTTER}</div>""",
    ],
    ids="semantic bare classes table interrupted nested headers columns wrapped".split(),
)
def test_extracts_article_from_common_layouts(html):
    assert extract_standalone_text(html) == f"Title {FIRST} {SECOND}"


def test_decodes_html_entities_and_normalises_whitespace():
    html = "<p> a&amp;lt;<b>b</b>c&nbsp;&#233;\n\t1 < 2<br>d</p><ul><li>e<li><a>f</a></ul>&#x1F600;"
    assert extract_standalone_text(html) == "a&lt;bc é 1 < 2 d e f 😀"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <h1> </article> x".split()
        )
    )
)
def test_preserves_text_in_malformed_html(fragments):
    assert parse_page("".join(fragments)).text("body").count("x") == fragments.count(
        "x"
    )


def test_host_consensus_overrides_per_page_heuristic(spark):
    rng = random.Random(1)

    def build_html(page_number, first_text, second_text):
        return f"<div class='k1 page-{page_number}'><p>{first_text}</div><div class=z><p>{second_text}</div>"

    articles = [generate_text(rng, 20 if n == 0 else 200) for n in range(6)]
    rows = [
        (f"http://a.org/{n}", build_html(n, article, generate_text(rng, 80)))
        for n, article in enumerate(articles)
    ]
    rows += [
        (f"http://b.org/{n}", build_html(n, generate_text(rng, 80), article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (f"http://a.org/new/{n}", f"<main>{article}</main>x")
        for n, article in enumerate(articles)
    ]
    assert extract_standalone_text(rows[0][1]) != articles[0]
    texts = dict(extract_main_text(pages(spark, rows)).select("url", "text").collect())
    assert texts == {url: articles[int(url[-1])] for url, _ in rows}


def make_single_host_pages(num_templates):
    """Yield (url, html, article) for three pages per template on a single host.

    Each template's first page has more boilerplate than article, to mislead per-page extraction.
    """
    rng = random.Random(7)
    for template_id in range(num_templates):
        for page_number in range(3):
            article = generate_text(rng, 200 if page_number else 20)
            boilerplate = generate_text(rng, 80)
            html = f"<div class=k{template_id}><p>{article}</div><div class=z><p>{boilerplate}</div>"
            yield f"http://a.org/{template_id}/{page_number}", html, article


@pytest.mark.parametrize("carried_paths", [32, 50])
def test_finds_consensus_for_every_template_of_a_host(
    spark, without_broadcasts, carried_paths
):
    cases = list(make_single_host_pages(50))
    cases += cases[-3:] + [
        (url.replace("a.org", "b.org"), *rest) for url, *rest in cases[:3]
    ]
    pages_df = pages(spark, [case[:2] for case in cases])
    result = extract_main_text(pages_df, carried_paths=carried_paths)
    assert result.columns == ["url", "html", "text", "content_path"]
    assert Counter(row[:3] for row in result.collect()) == Counter(cases)


def test_applies_host_paths_from_previous_crawl_to_new_page(spark):
    (*new_page, article), *previous_crawl = make_single_host_pages(1)
    paths = host_paths(pages(spark, [case[:2] for case in previous_crawl]))
    assert extract_main_text(pages(spark, [new_page]), paths).first().text == article


def test_selects_article_when_extra_sibling_shifts_its_path():
    original_path = parse_page(f"<div><p>{FIRST}</div>").choose([])
    shifted_page = parse_page(f"<div>Closed today</div><div><p>{FIRST}</div>")
    assert shifted_page.text(shifted_page.choose([original_path])) == FIRST


def test_handles_edge_case_rows(spark, without_broadcasts):
    long_text = generate_text(random.Random(2), 200_000)
    cases = [
        ("http://a.org/", None, ""),
        ("http://a.org/", "", ""),
        ("http://a.org/", f"<nav>{CLUTTER}</nav>", ""),
        ("http://a.org/", f"<article>{long_text}", long_text),
        ("http://a.org/", "<article>Short", "Short"),
        ("http://a.org/", "<article></article><div>Not the article</div>", ""),
        (None, "plain text", "plain text"),
        ("no host", "<div>" * 5_000 + "deep<a href='", "deep"),
        ("", "&#" + "9" * 5_000 + ";", "�"),
    ] * 2
    pages_df = with_clashing_columns(
        pages(spark, [case[:2] for case in cases]), "text", "host", "_paths"
    )
    actual = (
        extract_main_text(pages_df)
        .select("url", "html", "text", "host", "_paths")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*case, "mine", "mine") for case in cases
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
