"""Tests for URL rules and block propagation via redirects and canonical links (synthetic data)."""

import random

import pytest
from pyspark.sql.functions import lit

from roadtoll.llm import urls
from roadtoll.llm.queries import URL_RULES
from roadtoll.llm.stars import star_components
from roadtoll.storage import create_small_df
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import CLASHING_NAMES, sort_rows


def run_url_filter(spark, rows, rules=URL_RULES, redirects=None):
    pages_df = create_small_df(spark, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.select(
        "*", *(lit("mine").alias(name) for name in CLASHING_NAMES)
    )
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    redirects_df = redirects and create_small_df(
        spark, redirects, "url string, location string"
    )
    return urls.filter_urls(pages_df, rules, redirects_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(urls, "BROADCAST_RULE_BYTES", broadcast_bytes)
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("x://É.net/es/\n://b/#/c", "É.net", "/es/\n://b/", "net/es/", "block"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
        ("http://tie.test/", "tie.test", "/", "tie.test", "allow"),
    ]
    edge_case_rules = [
        ("tie.test", None, "block"),
        ("TIE.test", "", "allow"),
        (None, "/", "block"),
    ]
    result_df = run_url_filter(
        spark, [(None, case[0], None) for case in cases], [*URL_RULES, *edge_case_rules]
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(actual) == sort_rows(cases)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    def build_html(canonical_url):
        return f'<p>{"text " * 5000}<LINK href="{canonical_url}" rel=canonical>'

    rows = [
        (
            1,
            "http://a.test/x/1",
            build_html("https://spam.example.net/fr/?a=1&amp;b=2#top"),
        ),
        (2, "http://a.test/y/z/2", build_html("../.././x/1")),
        (
            3,
            "http://b.test/",
            '<meta http-equiv="Refresh" content="0; URL=//a.test/y/z/2">',
        ),
        (4, "http://www.b.test/?utm_source=mail", ""),
        (5, "http://tiny.test/k", None),
        (6, "http://good.example.com/", build_html("http://b.test/")),
        (7, "http://c.test/", f"<!-- {build_html('http://b.test/')} -->"),
        (8, "http://c.test/8", build_html("/")),
        (9, None, build_html("http://b.test/")),
    ]
    redirects = [
        ("http://tiny.test/k", "/hop"),
        ("http://tiny.test/hop", "http://b.test/"),
        (None, "/"),
    ]
    result_df = run_url_filter(spark, rows, redirects=redirects).select(
        "page_id", "verdict", "blocked_via"
    )
    assert sort_rows(result_df.collect()) == [
        *((n, "block", "spam.example.net/fr/?a=1&b=2") for n in range(1, 6)),
        *((n, "allow", None) for n in range(6, 10)),
    ]


def test_long_paths_and_malformed_html(spark):
    rows = [
        (1, "http://a.test/" + "x/" * 200_000, '<link rel=canonical href="../a">'),
        (2, "http://a.test/2", "<link " * 200_000),
        (3, "http://a.test/3", "<!--" * 200_000),
        (4, "http://a.test/4", "<meta http-equiv=refresh " + "url " * 200_000),
    ]
    groups = dict(
        run_url_filter(spark, rows).select("page_id", "alias_group").collect()
    )
    assert groups == {1: "a.test/" + "x/" * 199_999 + "a"} | {
        n: f"a.test/{n}" for n in (2, 3, 4)
    }


def test_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, [(1, "http://a.test/", "")], rules=[]).first().verdict
        == "allow"
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((300, n) for n in range(200, 400) if n != 300)]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(70)]
    edges_df = create_small_df(
        spark, [*edges, *edges[:5], (900, 900), (None, 1)], "a int, b int"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, star_components(edges_df).collect())) == sorted(
        expected.items()
    )
