import re
from urllib.parse import urljoin

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from probeloom.llm.queries import URL_RULES
from probeloom.llm.url_filter import RULE_SCHEMA, classify_pages
from probeloom.llm.urls import normalize_url, resolve_url
from probeloom.sources.tables import create_local_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import get_query_plan

BLOCKED = "https://x.com/de/1"
ALLOWED = "https://x.com/fr/1"


def run_url_filter(spark, pages, redirects=None, rules=URL_RULES):
    pages_df = create_local_table(
        spark, "page_id bigint, url string, html string", pages
    )
    return classify_pages(
        pages_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}),
        create_local_table(spark, RULE_SCHEMA, rules),
        redirects and create_local_table(spark, "url string, target string", redirects),
    )


def canonical(url):
    return f'<head><link rel="stylesheet" href="a.css"><LINK href="{url}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Example.ORG/es/x?y": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#/es/": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "x://É.net/a://b.com/de/": ("É.net", "/a://b.com/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("block", "tie.net", ""),
        ("allow", "TIE.net", None),
        ("block", None, ""),
    ]
    pages = [(n or None, url, None) for n, url in enumerate(expected)] * 2
    classified_df = run_url_filter(spark, pages, rules=rules)
    expected_rows = sort_rows((page_id, *expected[url]) for page_id, url, _ in pages)
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected_rows
    )
    assert not re.search("Python|Arrow", get_query_plan(classified_df))


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark, either_plan):
    meta_refresh = """<meta content="0; URL='../1'" http-equiv="Refresh">"""
    cases = [
        ("http://a.net/1", LONG_TEXT + canonical(BLOCKED), "block", "com/de/"),
        ("https://A.net:443/1#top", None, "block", "com/de/"),
        ("http://a.net/old/2", meta_refresh, "block", "com/de/"),
        ("http://hop.net/0", None, "block", "com/de/"),
        ("http://a.net/3", f"<!-- {canonical(BLOCKED)} -->", "allow", None),
        ("http://a.net/4", f"<script>'{canonical(BLOCKED)}'</script>", "allow", None),
        ("http://a.net/5", f'<a href="{BLOCKED}">', "allow", None),
        (None, canonical(BLOCKED), "allow", None),
        ("http://b.net/1", canonical(ALLOWED), "allow", "com/fr/"),
        ("http://x.com/de/2", canonical("//b.net/1"), "block", None),
        ("http://x.com/fr/3", canonical("/de/3"), "allow", None),
    ]
    redirect_chain = [(f"http://hop.net/{n}", str(n + 1)) for n in range(9)]
    pages = [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
    classified_df = run_url_filter(
        spark, pages, [*redirect_chain, ("http://hop.net/9", BLOCKED), (None, None)]
    )
    actual = collect_sorted_rows(classified_df, "page_id", "verdict", "alias_rule")
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_url_resolution_matches_urljoin(spark):
    base_url = "http://a.net/b/c/d?q"
    references = "g ./g g/ /g //g.net ?y g?y#s #s . .. ../g ../../../g /./g https://h.net/x".split()
    rows = [
        (base_url, reference, urljoin(base_url, reference)) for reference in references
    ]
    df = create_local_table(spark, "base string, reference string, joined string", rows)
    resolved_df = df.withColumn("url", resolve_url(F.col("base"), F.col("reference")))
    pairs = resolved_df.select(
        normalize_url(F.col("url")), normalize_url(F.col("joined"))
    ).collect()
    assert [actual for actual, _ in pairs] == [expected for _, expected in pairs]


def test_accepts_empty_tables_and_rejects_unknown_actions(spark):
    assert run_url_filter(spark, [], rules=[]).isEmpty()
    with pytest.raises(PySparkException, match="action"):
        run_url_filter(spark, [], rules=[("deny", "a.net", "/")])
