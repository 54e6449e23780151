import re
from collections import Counter
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import with_clashing_columns
from wardcast.llm import urls
from wardcast.llm.queries import URL_RULES, url_verdicts
from wardcast.llm.url_filter import filter_urls
from wardcast.session import create_literal_df


@pytest.fixture
def judge(spark):
    def run_filter(pages, redirects=(), rules=URL_RULES):
        return filter_urls(
            with_clashing_columns(
                create_literal_df(spark, pages, "url string, html string"),
                "host",
                "rule",
            ),
            create_literal_df(spark, rules, "action string, host string, path string"),
            create_literal_df(spark, redirects, "source string, target string"),
        )

    return run_filter


def make_canonical_link_html(target):
    return f'<head><link href="{target}" rel=canonical></head>'


def test_applies_longest_matching_rule_on_edge_cases(judge, without_broadcasts):
    long_host = "a." * 20_000 + "net"
    expected = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/es/",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/://other.com/", "net", "/es/://other.com/", "net/es/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/fr/\n", long_host, "/fr/\n", "net/fr/", "block"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org", "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 3
    edge_case_rules = [
        ("block", "tie.org", None),
        ("allow", "TIE.org", ""),
        ("block", None, ""),
        (None, "com", ""),
    ]
    result = judge(
        [(url, None) for url, *_ in expected],
        [(None, "http://a.org/")],
        [*URL_RULES, *edge_case_rules] * 2,
    )
    actual = result.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(judge):
    meta_refresh = "<META HTTP-EQUIV='Refresh' CONTENT='0; URL=../mirror?a=1&amp;b=2'>"
    ignored_links = f"<!-- {make_canonical_link_html('//a.net/es/1')} --><script>{make_canonical_link_html('//a.net/es/1')}</script>"
    cases = {
        "http://a.org/mirror?a=1&b=2": (
            make_canonical_link_html("https://a.net/es/1"),
            "block",
        ),
        "http://a.org/old/page": ("x" * 500_000 + meta_refresh, "block"),
        "https://A.org/old/page?utm_source=feed#top": ("", "block"),
        "http://hop.org/0": ("", "block"),
        "http://b.net/fr/2": (make_canonical_link_html("//b.org/home"), "block"),
        "http://b.org/home": ("", "block"),
        "http://a.org/unrelated": (ignored_links, "allow"),
        "http://c.net/es/3": (make_canonical_link_html("http://c.com/3"), "block"),
        "http://c.com/3": ("", "allow"),
        "http://c.org/3": (make_canonical_link_html("http://c.net/es/3"), "allow"),
    }
    redirects = [(f"http://hop.org/{n}", f"http://hop.org/{n + 1}") for n in range(20)]
    redirects += [
        ("http://hop.org/20", "http://a.org/old/page"),
        ("http://hop.org/5", "http://hop.org/0"),
    ]
    result = judge(
        [(url, html) for url, (html, _) in cases.items()], redirects
    ).collect()
    assert {row.url: row.verdict for row in result} == {
        url: case[1] for url, case in cases.items()
    }
    assert {row.blocked_alias for row in result} == {None, "a.net/es/1", "b.net/fr/2"}


def test_url_resolution_matches_urljoin(spark):
    base_url = "https://a.org/b/c/d?q=1#f"
    references = [
        "g",
        "./g/",
        "../g",
        "../../../g",
        "/g/.",
        "..",
        "//h.org/g",
        "?y",
        "#s",
        "x/../y?a/../b",
        "ftp://z",
    ]
    df = create_literal_df(spark, zip(references), "reference string")
    absolute_url = urls.remove_dot_segments(
        urls.resolve_url(lit(base_url), col("reference"))
    )
    assert dict(df.select("reference", absolute_url).collect()) == {
        r: urljoin(base_url, r) for r in references
    }


def test_empty_inputs(judge):
    assert judge([]).collect() == []
    assert judge([("http://a.net/es/", "")], rules=[]).first().verdict == "allow"


def test_plan_has_no_sort_merge_join_python_udfs_or_html_column(spark, sample_dir):
    plan = (
        url_verdicts(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("SortMergeJoin|Python|Arrow|html", plan)
